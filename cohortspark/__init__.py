"""cohortspark: cohort phenotyping and genetic association on Spark DataFrames.

The package finds disease cases in coded health records, builds drug
vocabularies for clinical review, derives drug-exposure and repeat-treatment
evidence, evaluates rule-based severity definitions, prepares phenotype and
covariate tables for genetic analysis, and runs per-variant association scans.

Layout:

* ``sources``   - declared table schemas, readers and writers.
* ``functions`` - column expressions (dose masking, sentinels, statistics).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks.
* ``plans``     - named end-to-end queries and batch jobs over a table folder.
* ``streaming`` - incremental ingestion of new record drops.
* ``study``     - the atopic dermatitis severity study, expressed as data.
"""

__version__ = "0.1.0"
