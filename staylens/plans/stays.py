"""The stay cohort as one lazy plan over the raw extracts.

``StayData`` holds the raw tables and builds, on demand, the current stays,
the merged table, the cohort (exclusions, comorbidity count, death event)
and the model table (filled primary procedure, multi-hot secondary codes).
Intermediate frames are memoised per instance so one job reuses one plan.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators import cohort as C
from staylens.operators import records as R
from staylens.operators.spec import VariableSpec, apply_variable_spec, collect_spec
from staylens.session import col, run_folder
from staylens.sources.tables import load

KEY = "KEYCSV"
RESPONSE = "LOS.x"
DISPOSITION = "DISPUNIFORM.x"

# Predictors of the default stay models: (name, kind) in design order.
KNOWLEDGE = [("AGE", "continuous"), ("FEMALE", "categorical"), ("RACE", "categorical")]
DATA = [("NDX", "continuous"), ("NPR", "continuous"), ("N_CM", "continuous"),
        ("ATYPE", "categorical"), ("PAY1", "categorical"), ("HCUP_ED", "categorical")]


@dataclass
class StayData:
    """Raw extracts of one data folder and the frames derived from them."""

    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict)

    def __post_init__(self):
        # Inferring filters from constraints is exponential in the number of
        # derived, null-checked columns of these wide stay plans; the filters
        # it would add are already explicit here.
        self.spark.conf.set("spark.sql.constraintPropagation.enabled", "false")
        # The JVM does not compile the long method that Spark generates to scan and sort
        # some 40 columns at once, so wider rows are sorted apart from their scan.
        self.spark.conf.set("spark.sql.codegen.maxFields", "30")

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = load(self.spark, self.root, name)
        return self._cache[name]

    def _saved(self, df: DataFrame, name: str) -> DataFrame:
        path = run_folder(self.spark, name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    @property
    def core(self) -> DataFrame:
        return self.table("stay_core")

    @property
    def detail(self) -> DataFrame:
        return self.table("stay_detail")

    @property
    def crosswalk(self) -> DataFrame:
        return self.table("code_crosswalk")

    @property
    def spec(self) -> DataFrame:
        return self.table("variable_spec")

    @property
    def icu(self) -> DataFrame:
        return self.table("icu_stays")

    @cached_property
    def current(self) -> DataFrame:
        """Latest submission per stay of the full extract."""
        return R.current_stays(self.detail)

    @cached_property
    def merged(self) -> DataFrame:
        """Short extract merged with the current stays; clashing names get .x and .y."""
        return R.merge_stay_records(self.core, self.detail, current=self.current)

    @cached_property
    def cohort(self) -> DataFrame:
        """Merged stays minus excluded dispositions, with N_CM and died."""
        c = C.cohort_filter(self.merged, DISPOSITION)
        c = C.comorbidity_count(c)
        return C.derive_event(c, DISPOSITION, "died")

    def store_cohort(self, names: list[str]) -> None:
        """Save these columns and the key of the cohort, for jobs that read no others but read them several times."""
        if "stored cohort" not in self._cache:
            columns = [col(n) for n in dict.fromkeys([KEY, *names])]
            self._cache["stored cohort"] = self.cohort = self._saved(self.cohort.select(*columns), "cohort")

    @cached_property
    def vocabulary(self) -> list[tuple[str, int]]:
        """Secondary-code vocabulary of the current stays (bounded by the code systems)."""
        return C.collect_vocabulary(C.vocabulary_of(self.code_sets))

    @cached_property
    def code_sets(self) -> DataFrame:
        """Secondary codes per current stay and family; saved.

        The codes of a submission are gathered before the latest one is chosen, so only short arrays are exchanged.
        """
        order = ["received_at", "PKEYCSV"]
        return self._saved(R.current_stays(C.wide_code_sets(self.detail, self.crosswalk, *order)).drop(*order), "code_sets")

    @cached_property
    def full_model_table(self) -> DataFrame:
        """Cohort with PRCCS1 filled (0 = no procedure) and all multi-hot columns."""
        filled = C.fill_missing(self.cohort, {"PRCCS1": 0})
        return C.multi_hot(filled, self.code_sets, self.vocabulary)

    def available_columns(self) -> list[str]:
        names = [n for _, _, n in C.vocabulary_names(self.vocabulary)]
        return self.merged.columns + ["N_CM", "died"] + names

    def applied_spec(self, spec_name: str = "stay_los") -> DataFrame:
        if spec_name == "icu_los":
            return apply_variable_spec(self.spec, spec_name, self.icu.columns)
        return apply_variable_spec(self.spec, spec_name, self.available_columns())

    def variable_spec(self, spec_name: str = "stay_los") -> VariableSpec:
        order = self.icu.columns if spec_name == "icu_los" else self.available_columns()
        return collect_spec(self.applied_spec(spec_name), order)

    def model_table(self, spec_name: str = "stay_los",
                    extra: list[str] | None = None) -> tuple[DataFrame, VariableSpec]:
        """The model table narrowed to the spec's included, present columns (key kept).

        Only the multi-hot columns the spec uses are built.  ``extra`` adds
        columns the spec leaves out, such as another response.
        """
        vs = self.variable_spec(spec_name)
        keep = [KEY] + [c for c in vs.columns() if c != KEY]
        for e in [RESPONSE] + (extra or []):
            if e not in keep:
                keep.append(e)
        wanted = set(keep)
        vocab = [(f, c) for f, c, n in C.vocabulary_names(self.vocabulary) if n in wanted]
        filled = C.fill_missing(self.cohort, {"PRCCS1": 0})
        table = C.multi_hot(filled, self.code_sets, vocab)
        return table.select(*[col(c) for c in dict.fromkeys(keep)]), vs

    def default_rows(self, extra: list[str] | None = None) -> DataFrame:
        """Cohort stays complete in LOS.x, the default predictors and ``extra`` columns."""
        need = [RESPONSE] + [n for n, _ in KNOWLEDGE + DATA] + (extra or [])
        cond = None
        for n in need:
            e = col(n).isNotNull()
            cond = e if cond is None else cond & e
        return self.cohort.filter(cond)
