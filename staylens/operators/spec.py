"""Variable specs: which columns are ids, responses, knowledge-driven or data-driven predictors.

A spec row names a column (``colname``), its role (``drivenType``), its
logical type (``dataType``) and whether it is used (``includedInAnalysis``).
Knowledge-driven predictors are chosen by a domain expert and are never
screened out or penalised; data-driven ones must earn their place.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.columns import strip_ws

log = logging.getLogger(__name__)


def _norm(c):
    t = F.lower(strip_ws(c))
    return F.when(t == "", None).otherwise(t)


def normalize_spec(spec: DataFrame, spec_name: str | None = None) -> DataFrame:
    """Included rows of a spec with trimmed names and lower-cased roles and types.

    ``includedInAnalysis`` of ``no`` (any case, any blanks) excludes; blank or
    null includes.  Exact repeated rows count once.
    """
    s = spec if spec_name is None else spec.filter(F.col("spec_name") == spec_name)
    inc = _norm(F.col("includedInAnalysis"))
    s = s.filter(inc.isNull() | (inc != "no"))
    return s.select(
        "spec_name",
        strip_ws(F.col("colname")).alias("colname"),
        _norm(F.col("drivenType")).alias("role"),
        _norm(F.col("dataType")).alias("data_type"),
    ).distinct()


def apply_variable_spec(spec: DataFrame, spec_name: str, available: list[str]) -> DataFrame:
    """Included variables of ``spec_name`` with ``present`` telling whether the data has them.

    Absent included variables are logged and reported with ``present`` false;
    they are left out of modelling.
    """
    have = spec.sparkSession.createDataFrame([(c,) for c in available], "colname string")
    norm = normalize_spec(spec, spec_name)
    out = (norm.join(have.withColumn("present", F.lit(True)), "colname", "left")
           .select("spec_name", "colname", "role", "data_type",
                   F.coalesce("present", F.lit(False)).alias("present")))
    return out


@dataclass
class VariableSpec:
    """Driver-side view of a spec (sized by the number of variables, never by rows)."""

    ids: list[str] = field(default_factory=list)
    responses: list[str] = field(default_factory=list)
    knowledge: list[tuple[str, str]] = field(default_factory=list)
    data: list[tuple[str, str]] = field(default_factory=list)
    absent: list[str] = field(default_factory=list)

    @property
    def predictors(self) -> list[tuple[str, str]]:
        return self.knowledge + self.data

    def columns(self) -> list[str]:
        return self.ids + self.responses + [n for n, _ in self.predictors]


def collect_spec(applied: DataFrame, order: list[str] | None = None) -> VariableSpec:
    """Gather an applied spec on the driver, variables in data-column order when given."""
    rows = applied.collect()
    pos = {c: i for i, c in enumerate(order or [])}
    rows = sorted(rows, key=lambda r: (pos.get(r["colname"], len(pos)), r["colname"]))
    vs = VariableSpec()
    for r in rows:
        if not r["present"]:
            vs.absent.append(r["colname"])
            continue
        kind = r["data_type"] or "continuous"
        if r["role"] == "id":
            vs.ids.append(r["colname"])
        elif r["role"] == "response":
            vs.responses.append(r["colname"])
        elif r["role"] == "knowledge":
            vs.knowledge.append((r["colname"], kind))
        elif r["role"] == "data":
            vs.data.append((r["colname"], kind))
    if vs.absent:
        log.warning("included variables absent from the data: %s", ", ".join(vs.absent))
    return vs
