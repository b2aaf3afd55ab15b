"""Detection of personal data: fixed formats, and look-alikes judged by boosted trees."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.common import saved, unit_draw

KINDS = ("email", "ip", "card", "phone")
PRECISION = 0.95

# Matches of these formats count once they pass ``_valid``.  Possessive repetition and
# the looks behind keep the search linear and change no match: a run of characters that
# fails from its start fails from any later place in it.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Wider nets, whose finds the model judges.
CANDIDATES = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++ ?(?:@|\(at\)|\[at\]) ?[\p{L}\p{N}-]++"
             r"(?: ?(?:\.|\(dot\)|\[dot\]) ?[\p{L}\p{N}-]++)++",
    "card": r"(?<![\p{L}\p{N}])[0-9](?:[\x20._/-]?[0-9]){11,}+(?![\p{L}\p{N}])",
    "phone": r"(?<![\p{L}\p{N}])\(?[0-9](?:[\x20()./-]{0,2}[0-9]){6,}+(?![\p{L}\p{N}])",
}
# Valid finds in the wider spellings: numbers without their country code or with other separators, masked addresses.
RESPELLED = {"email": [("@", " (at) "), (r"\.", " (dot) ")], "card": [("[ -]", ".")],
             "phone": [(r"^\+[0-9]{1,3}[\x20.)-]+", ""), (r"^\+", "")]}
HINTS = {"email": "mail|contact|write", "ip": "ip|server|host|address", "card": "card|visa|master|account|pay",
         "phone": "phone|tel|call|fax|mobile"}


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    turned = F.reverse(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(turned, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: Column, found: Column, digits: Column) -> Column:
    part = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
    n = F.length(digits)
    return (F.when(kind == "email", True).when(kind == "ip", F.regexp_like(found, F.lit(rf"^{part}(\.{part}){{3}}$")))
            .when(kind == "card", F.when(n.between(12, 19), _luhn(digits)).otherwise(False)).otherwise(n.between(9, 15)))


def _found(texts: DataFrame) -> DataFrame:
    """A row per find of each pattern with its place, and one without a find for every other text."""
    nets = [(k, False, p) for k, p in FORMATS.items()] + [(k, True, p) for k, p in CANDIDATES.items()]
    # The text between finds gives their places and their surroundings.
    finds = F.array(*[F.struct(F.lit(kind).alias("kind"), F.lit(wide).alias("wide"),
                               F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("found"),
                               F.split("text", pattern, -1).alias("between")) for kind, wide, pattern in nets])
    some = F.when(F.regexp_like("text", F.lit(r"[0-9@]|[(\[]at[)\]]")), F.filter(finds, lambda x: F.size(x["found"]) > 0))
    find = F.transform("net.found", lambda found, i: F.struct(
        i.alias("i"), found.alias("found"), F.length(F.get("net.between", i)).alias("gap"),
        F.right(F.get("net.between", i), F.lit(24)).alias("before"),
        F.left(F.get("net.between", i + 1), F.lit(2)).alias("after")))
    rows = (texts.withColumn("doc", F.monotonically_increasing_id())
            .select("id", "doc", F.explode_outer(some).alias("net"))
            .select("id", "doc", "net.kind", "net.wide", F.explode_outer(find).alias("find"))
            .select("id", "doc", "kind", "wide", "find.*"))
    so_far = Window.partitionBy("doc", "kind", "wide").orderBy("i")
    return (saved(rows, "finds").withColumn("end", F.sum(F.col("gap") + F.length("found")).over(so_far))
            .withColumn("start", F.col("end") - F.length("found"))
            .withColumn("digits", F.regexp_replace("found", "[^0-9]", ""))
            .withColumn("valid", _valid(F.col("kind"), F.col("found"), F.col("digits"))))


def _plausible() -> Column:
    """Whether a find of the wider nets can be what it looks like: right digits, or a host that ends in a word."""
    host = F.regexp_like("found", F.lit(r"\p{L}{2,}$|xn--[\p{L}\p{N}-]+$")) & ~F.regexp_like("found", F.lit(r"[^\x20]\.\x20"))
    return F.coalesce(F.col("valid") & ((F.col("kind") != "email") | host), F.lit(False))


def _respelled(finds: DataFrame) -> DataFrame:
    """Valid finds of ``FORMATS`` as they would be written in the wider spellings."""
    found = F.col("found")
    for kind, steps in RESPELLED.items():
        new = F.col("found")
        for old, by in steps:
            new = F.regexp_replace(new, F.lit(old), F.lit(by))
        found = F.when(F.col("kind") == kind, new).otherwise(found)
    return finds.filter(F.col("kind").isin(list(RESPELLED))).withColumn("found", found)


def _features(rows: DataFrame) -> DataFrame:
    """Format and surroundings; not the digits' number or checksum, by which bad examples are chosen."""
    marks = {"kind": F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind")),
             "letters": F.length(F.regexp_replace("found", r"\P{L}", "")),
             "groups": F.regexp_count("found", F.lit("[0-9]+")), "points": F.regexp_count("found", F.lit(r"\.")),
             "spaces": F.regexp_count("found", F.lit(" ")),
             "glued": F.regexp_like("before", F.lit(r"[^\s+(]$")), "goes on": F.regexp_like("after", F.lit(r"^[^\s.,;)]")),
             **{f"{k} hint": F.regexp_like("before", F.lit(rf"(?i)\b({words})")) for k, words in HINTS.items()}}
    named = rows.select("*", *[F.coalesce(c.cast("double"), F.lit(0.0)).alias(f"is {name}") for name, c in marks.items()])
    return VectorAssembler(inputCols=[f"is {name}" for name in marks], outputCol="features").transform(named)


def _judged(found: DataFrame) -> DataFrame:
    """The candidates outside all valid formats that the model takes for personal data.

    Good examples are candidates that overlap a valid format of their own kind, and valid
    finds respelled.  Bad ones overlap only another kind, or have digits or a host that
    cannot be right.  Other candidates are no examples, so how common a spelling is does
    not speak against it.  Trees learn from all examples but a fifth, held out, on which each
    kind gets the lowest threshold at which ``PRECISION`` of what passes is good.  No leaf holds fewer than 20 examples.
    """
    candidates = found.filter("wide").withColumn("plausible", _plausible())
    label = F.when(F.col("same"), 1.0).when(F.col("covered") | ~F.col("plausible"), 0.0)
    columns = ["doc", "start", "kind", "found", "before", "after", "label"]
    examples = candidates.withColumn("label", label).filter("label is not null").select(columns).union(
        _respelled(found.filter("not wide and valid")).withColumn("label", F.lit(1.0)).select(columns))
    examples = saved(_features(examples).select("doc", "start", "kind", "features", "label"), "examples")
    ready = _features(candidates.filter("plausible and not covered"))
    held_out = unit_draw(3, F.col("doc"), F.col("start")) < 0.2
    learn = examples.filter(~held_out)
    seen = {(r["kind"], r["label"]) for r in learn.select("kind", "label").distinct().collect()}
    if len({label for _, label in seen}) < 2:  # nothing speaks against a kind with good examples only
        return ready.filter(F.col("kind").isin([kind for kind, label in seen if label]))
    model = GBTClassifier(maxIter=10, maxDepth=4, minInstancesPerNode=20, seed=1).fit(learn)
    chance = vector_to_array("probability")[1]
    levels = (model.transform(examples.filter(held_out)).groupBy("kind", F.floor(chance * 50).alias("level"))
              .agg(F.sum("label").alias("good"), F.count("*").alias("n")).collect())
    passes = F.lit(False)
    for kind in KINDS:
        good, n, threshold = 0.0, 0, None
        own = sorted((r for r in levels if r["kind"] == kind), key=lambda r: -r["level"])
        for r, below in zip(own, [r["level"] + 1 for r in own[1:]] + [0], strict=False):
            good, n = good + r["good"], n + r["n"]
            if good >= PRECISION * n:
                threshold = (r["level"] + below) / 100  # halfway to the next scores that occur
        if threshold is not None:
            passes = passes | ((F.col("kind") == kind) & (chance >= max(threshold, 0.5)))
    return model.transform(ready).filter(passes)


def find_private_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's id with ``base_spans`` and ``spans``, arrays of (start, place, end, kind).

    Start and end count code points, the end exclusive; ``place`` is that of the kind in
    ``KINDS``.  Base spans are the valid finds of ``FORMATS``, leftmost and without overlap
    within a kind.  ``spans`` also holds what boosted trees accept of the wider nets, by
    format and surroundings; these never overlap a base span.  Spans are sorted by start,
    then kind.  Null and empty texts have none, and repeated rows are searched apart.
    Whole texts are read, and only finds are shuffled.
    """
    found = _found(docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")))
    base = ~F.col("wide") & F.col("valid")

    def overlaps(*group: str) -> Column:
        by_start = Window.partitionBy("doc", *group).orderBy("start")
        before = F.max(F.when(base, F.col("end"))).over(by_start.rangeBetween(Window.unboundedPreceding, 0))
        after = F.min(F.when(base, F.col("start"))).over(by_start.rangeBetween(0, Window.unboundedFollowing))
        return F.coalesce(before > F.col("start"), F.lit(False)) | F.coalesce(after < F.col("end"), F.lit(False))

    found = saved(found.withColumn("covered", overlaps()).withColumn("same", overlaps("kind")), "spans")
    added = _judged(found)
    spans = found.select("id", "doc", "start", "end", "kind", F.coalesce(base, F.lit(False)).alias("base"),
                         F.lit(False).alias("added")).union(
        added.select("id", "doc", "start", "end", "kind", F.lit(False), F.lit(True)))
    place = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind"))
    span = F.struct("start", place.alias("place"), "end", "kind")
    return spans.groupBy("doc", "id").agg(
        F.sort_array(F.collect_list(F.when(F.col("base"), span))).alias("base_spans"),
        F.sort_array(F.collect_list(F.when(F.col("base") | F.col("added"), span))).alias("spans")).select(
        F.col("id").alias(id_col), "base_spans", "spans")
