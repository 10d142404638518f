"""DataFrame -> DataFrame operators for cohort phenotyping and association."""
