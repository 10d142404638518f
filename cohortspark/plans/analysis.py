"""Named queries that prepare and check the analysis tables: sample
exclusions, phenotype and covariate files, eligibility lists and the
reconciliation of people lost between severity flags and analysis files.

Every function takes ``(spark, root)``, ``root`` being the folder of cohort
tables; optional keyword parameters follow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark import study
from cohortspark.operators import analysis
from cohortspark.plans.study_data import StudyData
from cohortspark.sources.tables import PC_COLUMNS


class AnalysisData(StudyData):
    """Study intermediates plus the analysis rows after exclusions."""

    def analysis_rows(self, reasons: Sequence[str] = study.DEFAULT_EXCLUSIONS) -> DataFrame:
        """Severity rows after withdrawals, linkage and sample exclusions."""
        t = self.tables
        return analysis.apply_exclusions(self.severity, t.withdrawals, t.linker, t.exclusions, reasons)

    def linked_rows(self) -> DataFrame:
        """Severity rows after withdrawals and linkage, before sample exclusions."""
        t = self.tables
        return analysis.apply_exclusions(self.severity, t.withdrawals, t.linker, t.exclusions, ())

    def phenotype(self, name: str = "severe", reasons: Sequence[str] = study.DEFAULT_EXCLUSIONS) -> DataFrame:
        """``fid, iid, severe`` for one analysed phenotype (``severe`` or ``mod_severe``)."""
        return analysis.phenotype_table(self.analysis_rows(reasons), study.ANALYSED_PHENOTYPES[name])

    def covariates(self, as_of_year: int, reasons: Sequence[str] = study.DEFAULT_EXCLUSIONS) -> DataFrame:
        """Covariates of the samples of the first phenotype; both phenotypes
        cover the same people, so one covariate table serves both."""
        t = self.tables
        return analysis.covariate_table(t.pcs, self.phenotype("severe", reasons), t.linker, t.participants,
                                        as_of_year, PC_COLUMNS)


def phenotype_file(spark: SparkSession, root: str) -> DataFrame:
    """Phenotype file of the severe definition (d4) after the default exclusions."""
    return AnalysisData(spark, root).phenotype("severe")


def mod_severe_phenotype_file(spark: SparkSession, root: str) -> DataFrame:
    """Phenotype file of the moderate-to-severe definition (d9)."""
    return AnalysisData(spark, root).phenotype("mod_severe")


def phenotype_export_coded(spark: SparkSession, root: str) -> DataFrame:
    """Phenotype file with binary traits recoded to 1 (control) / 2 (case)."""
    return analysis.recode_binary(phenotype_file(spark, root))


def phenotype_long(spark: SparkSession, root: str) -> DataFrame:
    """Both analysed phenotypes of the same people as one long table."""
    return analysis.phenotype_long(AnalysisData(spark, root).analysis_rows(), study.ANALYSED_PHENOTYPES)


def covariate_file(spark: SparkSession, root: str, as_of_year: int = study.DEFAULT_AS_OF_YEAR) -> DataFrame:
    """Ten principal components, sex and age of the phenotyped samples."""
    return AnalysisData(spark, root).covariates(as_of_year)


def covariate_export_coded(spark: SparkSession, root: str, as_of_year: int = study.DEFAULT_AS_OF_YEAR) -> DataFrame:
    """Covariate file with binary columns recoded to the 1/2 convention."""
    return analysis.recode_binary(covariate_file(spark, root, as_of_year))


def eligibility_lists(spark: SparkSession, root: str) -> DataFrame:
    """People excluded from and included in genetic analysis, by phenotype ID."""
    t = AnalysisData(spark, root).tables
    return analysis.eligibility(t.linker, t.withdrawals, t.exclusions, study.DEFAULT_EXCLUSIONS)


def exclusion_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per exclusion reason: entries, distinct samples and linked people."""
    t = AnalysisData(spark, root).tables
    return analysis.reason_counts(t.exclusions, t.linker)


def exclusion_scenarios(spark: SparkSession, root: str) -> DataFrame:
    """Cases and controls of d4 and d9 under the four exclusion scenarios."""
    ad = AnalysisData(spark, root)
    return analysis.scenario_counts(ad.linked_rows(), ad.tables.exclusions, study.EXCLUSION_SCENARIOS,
                                    list(study.ANALYSED_PHENOTYPES.values()))


def filter_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Rows and d4/d9 sums at each step from severity flags to phenotype file."""
    ad = AnalysisData(spark, root)
    after_withdrawals = ad.severity.join(ad.tables.withdrawals.select("eid").distinct(), "eid", "left_anti")
    return analysis.stage_sums([("severity", ad.severity), ("after_withdrawals", after_withdrawals),
                                ("after_exclusions", ad.analysis_rows())], ["d4", "d9"])


def withdrawn_in_outputs(spark: SparkSession, root: str, as_of_year: int = study.DEFAULT_AS_OF_YEAR) -> DataFrame:
    """Rows of the phenotype and covariate files that belong to withdrawn people."""
    ad = AnalysisData(spark, root)
    t = ad.tables
    counts = [analysis.leaked_ids(df, t.linker, t.withdrawals).agg(F.count("*").alias("leaked"))
              .select(F.lit(name).alias("output"), "leaked")
              for name, df in (("phenotype", ad.phenotype("severe")), ("covariates", ad.covariates(as_of_year)))]
    return counts[0].unionByName(counts[1])
