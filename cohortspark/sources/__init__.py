"""Table schemas, readers and writers."""

from cohortspark.sources.tables import CohortTables, SCHEMAS
from cohortspark.sources import writers
