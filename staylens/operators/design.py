"""Design matrices: continuous predictors pass through, categories become treatment dummies.

Levels are learned from the rows (one distinct job, bounded by the number of
levels) and kept in the fitted ``Design`` so new rows are encoded the same
way.  Numeric levels sort as numbers and the lowest level is the baseline.
Knowledge-driven predictors come first; each design column carries a
penalty factor (0 knowledge, 1 data) and a group (0 knowledge, then one per
data variable), so penalised fits never shrink expert-chosen terms.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.session import col

INTERCEPT = "(Intercept)"


@dataclass
class Term:
    """One design column."""

    name: str
    variable: str
    level: str | None
    role: str
    value: float | str | None = None


@dataclass
class Design:
    """A fitted encoding of predictors into design columns."""

    predictors: list[tuple[str, str, str]]  # (name, kind, role) in design order
    levels: dict[str, list] = field(default_factory=dict)
    means: dict[str, float] = field(default_factory=dict)
    terms: list[Term] = field(default_factory=list)

    @property
    def names(self) -> list[str]:
        return [t.name for t in self.terms]

    @property
    def penalty(self) -> list[float]:
        return [0.0 if t.role == "knowledge" else 1.0 for t in self.terms]

    @property
    def groups(self) -> list[int]:
        order, out = {}, []
        for t in self.terms:
            if t.role == "knowledge":
                out.append(0)
            else:
                order.setdefault(t.variable, len(order) + 1)
                out.append(order[t.variable])
        return out

    def variables(self, role: str | None = None) -> list[str]:
        return [n for n, _, r in self.predictors if role is None or r == role]

    def term_index(self, variable: str) -> list[int]:
        return [i for i, t in enumerate(self.terms) if t.variable == variable]

    def columns(self, shifted: bool = False) -> list[Column]:
        """Expressions for every design column as doubles (optionally mean-shifted)."""
        out = []
        for t in self.terms:
            if t.level is None:
                e = col(t.variable).cast("double")
                if shifted:
                    e = e - F.lit(self.means.get(t.variable, 0.0))
            else:
                e = (col(t.variable) == F.lit(t.value)).cast("double")
            out.append(e.alias(t.name))
        return out

    def to_json(self) -> str:
        return json.dumps({"predictors": self.predictors, "levels": self.levels, "means": self.means,
                           "terms": [asdict(t) for t in self.terms]})

    @staticmethod
    def from_json(text: str) -> "Design":
        d = json.loads(text)
        return Design([tuple(p) for p in d["predictors"]], d["levels"], d["means"],
                      [Term(**t) for t in d["terms"]])

    def unseen_levels(self, df: DataFrame) -> DataFrame:
        """Rows per (variable, value) of categorical predictors whose value the design lacks."""
        cats = [(n, self.levels[n]) for n, k, _ in self.predictors if k == "categorical"]
        parts = []
        for n, lv in cats:
            parts.append(df.select(F.lit(n).alias("variable"), col(n).cast("string").alias("value"))
                         .filter(F.col("value").isNotNull()
                                 & ~col(n).isin([v for v in lv]) if lv else F.lit(True)))
        if not parts:
            return df.sparkSession.createDataFrame([], "variable string, value string, n bigint")
        u = parts[0]
        for p in parts[1:]:
            u = u.unionByName(p)
        return u.groupBy("variable", "value").agg(F.count(F.lit(1)).alias("n"))


def _level_name(v) -> str:
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    return str(v)


def fit_design(df: DataFrame, predictors: list[tuple[str, str, str]]) -> Design:
    """Learn levels of categorical predictors and means of continuous ones from ``df``.

    ``predictors`` lists (name, kind, role); kind is ``continuous`` or
    ``categorical``, role ``knowledge`` or ``data`` (others are treated as
    unpenalised like knowledge).  Knowledge predictors are placed first.
    """
    ordered = [p for p in predictors if p[2] == "knowledge"] + [p for p in predictors if p[2] != "knowledge"]
    cats = [n for n, k, _ in ordered if k == "categorical"]
    conts = [n for n, k, _ in ordered if k != "categorical"]
    schema = {f.name: f.dataType for f in df.schema.fields}
    levels: dict[str, list] = {}
    num_cats = [c for c in cats if isinstance(schema[c], T.NumericType)]
    str_cats = [c for c in cats if c not in num_cats]
    if num_cats:
        long = (df.select(*[col(c).cast("double").alias(c) for c in num_cats])
                .unpivot([], num_cats, "v", "x").filter(F.col("x").isNotNull()).distinct())
        for r in long.collect():
            levels.setdefault(r["v"], []).append(r["x"])
    if str_cats:
        long = (df.select(*[col(c).cast("string").alias(c) for c in str_cats])
                .unpivot([], str_cats, "v", "x").filter(F.col("x").isNotNull()).distinct())
        for r in long.collect():
            levels.setdefault(r["v"], []).append(r["x"])
    for c in cats:
        levels[c] = sorted(levels.get(c, []))
    means = {}
    if conts:
        row = df.agg(*[F.avg(col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(conts)]).first()
        means = {c: float(row[f"m{i}"] or 0.0) for i, c in enumerate(conts)}
    terms = []
    for n, k, r in ordered:
        if k == "categorical":
            for v in levels[n][1:]:
                val = int(v) if isinstance(v, float) and v.is_integer() and isinstance(schema[n], T.IntegralType) else v
                terms.append(Term(f"{n}_{_level_name(v)}", n, _level_name(v), r, val))
        else:
            terms.append(Term(n, n, None, r))
    return Design(ordered, {k: [v for v in lv] for k, lv in levels.items()}, means, terms)


def design_long(df: DataFrame, design: Design, key: str = "KEYCSV") -> DataFrame:
    """One row per (row key, design column) whose value is not zero."""
    pairs = F.array(*[F.struct(F.lit(t.name).alias("term"), e.alias("value"))
                      for t, e in zip(design.terms, design.columns())])
    return (df.select(col(key).alias(key), F.inline(pairs)).filter(F.col("value") != 0)
            .select(key, "term", "value"))


def term_table(design: Design) -> list[tuple]:
    """(position, term, variable, level, penalty, group) per design column in design order."""
    return [(i + 1, t.name, t.variable, t.level, p, g)
            for i, (t, p, g) in enumerate(zip(design.terms, design.penalty, design.groups))]


def complete_rows(df: DataFrame, names: list[str]) -> DataFrame:
    """Rows with no null in any of ``names``."""
    cond = None
    for n in names:
        e = col(n).isNotNull()
        cond = e if cond is None else cond & e
    return df if cond is None else df.filter(cond)


def single_valued(rows: DataFrame, names: list[str]) -> set[str]:
    """Those of ``names`` that have at most one value; rows must be complete in them."""
    ends = rows.agg(*[f(col(n)).alias(f"{f.__name__}{i}") for i, n in enumerate(names) for f in (F.min, F.max)]).first()
    return {n for i, n in enumerate(names) if ends[f"min{i}"] == ends[f"max{i}"]}
