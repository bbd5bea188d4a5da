"""Find personal data in whole texts: fixed formats, and learned decisions on wider candidates.

Fixed patterns find e-mail addresses, IPv4 addresses, payment cards and international phone
numbers. Wide generators then propose overlapping spans that those patterns miss, such as
``name (at) host (dot) org`` or a phone number without a country code, and boosted trees
decide on each by its format and context. The trees become Spark expressions, so a document
is read once and never leaves its row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bayt.llm.expressions import let, matches
from bayt.session import materialize

KINDS = ("email", "ip", "card", "phone")
# Possessive quantifiers and the starts after a non-member keep each search linear in the text.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_AT, _DOT = r"(?:@| ?[(\[](?:at|AT)[)\]] ?| at )", r"(?:\.| ?[(\[](?:dot|DOT)[)\]] ?| dot )"
_SPELLED_DOT = r"(?: ?[(\[](?:dot|DOT|\.)[)\]] ?| dot )"
#: Wide patterns; each match is a candidate of the kind it is listed under.
CANDIDATES = {
    "email": rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{{1,64}}+{_AT}[A-Za-z0-9-]{{1,63}}+(?:{_DOT}[A-Za-z0-9-]{{2,63}}+)+",
    "ip": rf"(?<![0-9A-Za-z.])[0-9]{{1,3}}(?:{_SPELLED_DOT}[0-9]{{1,3}}){{3}}(?![0-9A-Za-z])",
    "card": r"(?<![0-9A-Za-z.+(-])[0-9](?:[ .\-]?[0-9]){11,18}(?![0-9A-Za-z])",
    "phone": r"(?<![0-9A-Za-z.+(-])[+(]?[0-9](?:[ ().\-/]{0,2}[0-9]){6,14}(?![0-9A-Za-z])",
}
#: What a text must hold for a wide pattern to be tried.
HINTS = {"email": _AT, "ip": rf"[0-9]{_SPELLED_DOT}[0-9]", "card": "[0-9]{2}", "phone": "[0-9]{2}"}
FEATURES = ("length", "digits", "groups", "luhn", "parens", "plus", "at", "dots", "bytes", "cue")
#: Most candidates that the trees are fitted on, and the documents they are taken from.
FIT_ROWS, FIT_DOCS = 10_000, 20_000


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of at most 20 digits passes the Luhn check."""
    padded = F.lpad(number, 20, "0")
    doubled = F.translate(padded, "0123456789", "0246813579")  # the digit sum of each digit's double
    return let(F.struct(padded.alias("p"), doubled.alias("d")), lambda x: reduce(
        lambda a, b: a + b, [F.substring(x["p"] if i % 2 else x["d"], i + 1, 1).cast("int") for i in range(20)]) % 10 == 0)


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}$")
    if kind == "card":
        return let(digits(value), lambda d: F.when(F.length(d).between(12, 19), luhn(d)).otherwise(False))
    return F.length(digits(value)).between(9, 15) if kind == "phone" else F.lit(True)


def fixed_spans(text: Column) -> Column:
    """Sorted spans of the fixed formats: an array of start, kind (its place in KINDS), end and value."""
    found = []
    for kind in KINDS:
        hint = {"email": "@", "phone": "+"}.get(kind)
        here = F.contains(text, F.lit(hint)) if hint else text.rlike("[0-9][ .-]?[0-9]" if kind == "card" else r"[0-9]\.[0-9]")
        found.append(F.when(here, _spans(matches(text, PATTERNS[kind]), kind, True)).otherwise(_none()))
    return F.sort_array(F.concat(*found))


def _spans(found: Column, kind: str, fixed: bool) -> Column:
    """Matches as spans of a kind; with ``fixed``, only those that pass the checks of its format."""
    valid = F.filter(found, lambda m: _valid(kind, m["value"])) if fixed else found
    return F.transform(valid, lambda m: F.struct(
        m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end"), m["value"].alias("value")))


def count_kind(spans: Column, kind: str) -> Column:
    """Number of spans of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def _none() -> Column:
    return F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")


def candidate_spans(text: Column, fixed: Column) -> Column:
    """Spans of the wide patterns that no fixed span overlaps."""
    wide = [F.when(text.rlike(HINTS[kind]), _spans(matches(text, pattern), kind, False)).otherwise(_none())
            for kind, pattern in CANDIDATES.items()]
    return F.filter(F.concat(*wide), lambda c: ~F.exists(fixed, lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])))


def describe(value: Column, before: Column) -> Column:
    """The measures of a candidate's format and of the text just before it, in the order of FEATURES."""
    number = digits(value)
    cue = before.rlike(r"(?i)\b(tel|phone|call|fax|mobile|mail|contact|card|visa|write)\b")
    return F.array(*[x.cast("double") for x in (
        F.length(value), F.length(number), F.size(F.split(value, "[^0-9]+")),
        F.when(F.length(number).between(12, 19), luhn(number)).otherwise(False), F.regexp_count(value, F.lit(r"[()\[\]]")),
        F.startswith(value, F.lit("+")), F.regexp_count(value, F.lit(r"(?i)@|\bat\b")), F.regexp_count(value, F.lit(r"(?i)\.|\bdot\b")),
        _valid("ip", F.regexp_replace(value, "[^0-9]+", ".")), cue)])


def training_spans(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Labelled spans: found values in other spellings (1), and numbers and phrases like them that are no such data (0)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    spans = docs.select(text.alias("t"), F.explode(fixed_spans(text)).alias("s")).select(
        F.col("s.kind").alias("kind"), F.col("s.value").alias("v"), F.substring("t", F.greatest(F.lit(1), F.col("s.start") - 19), F.least(F.lit(20), F.col("s.start"))).alias("before"))
    spans = materialize(spans.orderBy(F.xxhash64("v"), "v").limit(FIT_ROWS // 4))
    d = digits(F.col("v"))
    last = F.pmod(F.substring(d, -1, 1).cast("int") + 5, F.lit(10)).cast("string")
    email, ip, card, phone = (F.col("kind") == KINDS.index(k) for k in KINDS)

    def respelled(yes: Column, value: Column, label: int) -> Column:
        return F.when(yes, F.struct(value.alias("value"), F.lit(label).alias("label")))

    grouped = F.regexp_replace(d, "([0-9]{4})(?=[0-9])", "$1.")
    national = F.regexp_replace("v", r"^\+[0-9]{1,3}[ .-]*", "")
    forms = F.array(
        respelled(email, F.regexp_replace(F.regexp_replace("v", "@", " (at) "), r"\.", " (dot) "), 1),
        respelled(email, F.regexp_replace(F.regexp_replace("v", "@", " at "), r"\.", " dot "), 1),
        respelled(email, F.concat(F.regexp_extract("v", "^[^@]+", 0), F.lit(" at home.then")), 0),
        respelled(ip, F.regexp_replace("v", r"\.", " (dot) "), 1), respelled(ip, F.regexp_replace("v", r"\.", "[.]"), 1),
        respelled(ip, F.regexp_replace(F.regexp_replace("v", "^[0-9]+", "777"), r"\.", " dot "), 0),
        respelled(card, grouped, 1), respelled(card, F.concat(F.regexp_replace(d, ".$", ""), last), 0), respelled(card, F.substring(d, 1, 9), 0),
        respelled(phone & F.length(digits(national)).between(9, 11), national, 1), respelled(phone, d, 0), respelled(phone, F.substring(d, 1, 8), 0),
        respelled(phone, F.concat_ws("-", F.substring(d, 1, 4), F.substring(d, 5, 2), F.substring(d, 7, 2)), 0))
    return spans.select("before", F.explode(F.filter(forms, lambda x: x.isNotNull())).alias("f")).select("before", "f.value", "f.label")


def fit_scorer(docs: DataFrame, text_col: str = "text", precision: float = 0.99, trees: int = 10, depth: int = 4):
    """Fit boosted trees on :func:`training_spans`; returns a function from features to "is personal data", or None.

    The threshold is the lowest score at which held-out spans reach ``precision``. Without
    both labels among the spans there is nothing to learn, and only fixed formats are found.
    """
    spans = training_spans(docs, text_col)
    rows = spans.select(describe(F.col("value"), F.col("before")).alias("f"), F.col("label").cast("double").alias("label"), F.pmod(F.xxhash64("value"), F.lit(4)).alias("part"))
    rows = materialize(rows.select("label", "part", *[F.get("f", F.lit(i)).alias(n) for i, n in enumerate(FEATURES)]).coalesce(2))
    if rows.where("part > 0").select("label").distinct().count() < 2:
        return None
    table = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=1, labelCol="label").fit(table.where("part > 0"))
    roots = [(w, tree._call_java("rootNode")) for w, tree in zip(model.treeWeights, model.trees)]

    def leaf(node, f: Column) -> Column:
        if node.subtreeDepth() == 0:
            return F.lit(float(node.prediction()))
        split = node.split()
        return F.when(F.get(f, F.lit(split.featureIndex())) <= split.threshold(), leaf(node.leftChild(), f)).otherwise(leaf(node.rightChild(), f))

    def score(f: Column) -> Column:
        return reduce(lambda a, b: a + b, [F.lit(float(w)) * leaf(root, f) for w, root in roots])

    tested = rows.where("part = 0").select(score(F.array(*FEATURES)).alias("score"), "label").orderBy(F.desc("score")).collect()
    threshold, hits = float("inf"), 0
    for k, row in enumerate(tested, 1):
        hits += row["label"] == 1
        if hits / k >= precision and row["score"] > 0 and (k == len(tested) or tested[k]["score"] < row["score"]):
            threshold = row["score"]
    return lambda f: score(f) >= threshold


def find_personal_data(docs: DataFrame, scorer=None, text_col: str = "text") -> DataFrame:
    """Add ``base_spans`` (fixed formats) and ``spans`` (those and the accepted candidates) to each document.

    Both are sorted arrays of start, kind, end and value, in code points with an exclusive
    end; a null text counts as empty. Accepted candidates may overlap each other. Input columns
    of these names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))

    def added(fixed: Column) -> Column:
        def before(c: Column) -> Column:
            return F.substring(text, F.greatest(F.lit(1), c["start"] - 19), F.least(F.lit(20), c["start"]))

        return F.filter(candidate_spans(text, fixed), lambda c: let(describe(c["value"], before(c)), scorer))

    both = let(fixed_spans(text), lambda fixed: F.struct(
        fixed.alias("base"), (F.sort_array(F.array_distinct(F.concat(fixed, added(fixed)))) if scorer else fixed).alias("all")))
    found = docs.withColumn("_found", both)
    return found.withColumn("base_spans", F.col("_found.base")).withColumn("spans", F.col("_found.all")).drop("_found")


def write_spans(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the ``spans`` of each text by their kind in brackets; overlapping spans are replaced together."""
    text, names = F.col(text_col), F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])

    def step(acc: Column, s: Column) -> Column:
        new = F.concat(F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.get(names, s["kind"]))
        return F.when(s["start"] >= acc["at"], F.struct(s["end"].alias("at"), F.array_append(acc["parts"], new).alias("parts"))).otherwise(
            F.struct(F.greatest(acc["at"], s["end"]).alias("at"), acc["parts"].alias("parts")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    cleaned = F.aggregate("spans", start, step, lambda acc: F.concat(F.array_join(acc["parts"], ""), F.substring(text, acc["at"] + 1, F.length(text))))
    return docs.withColumn(text_col, F.when(F.size("spans") > 0, cleaned).otherwise(text))


def sample_documents(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """About FIT_DOCS documents, chosen by a hash of their id, to fit the trees on."""
    every = max(1, round(docs.count() / FIT_DOCS))
    return docs.where(F.pmod(F.xxhash64(id_col, F.lit("fit")), F.lit(every)) == 0)
