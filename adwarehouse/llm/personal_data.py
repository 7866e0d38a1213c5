"""Personal data in text, chosen by boosted trees among generous candidates.

Strict patterns find well-formed email addresses, IP addresses, card and phone
numbers.  Two loose generators propose more: number groups of any layout, and
addresses spelled out with "at" and "dot".  Gradient-boosted trees look at a
candidate's format and at the words around it, and a threshold calibrated on
examples they did not see selects the spans to redact.

The trees learn from examples made by rule, see :func:`labelled_candidates`.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Strict patterns. Possessive quantifiers and the checks before them keep long runs of letters or digits cheap.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Loose generators.
LOOSE = {
    "number": r"(?<![0-9A-Za-z])[+(]?[0-9][0-9\x20()./-]{5,28}[0-9](?![0-9A-Za-z])",
    "address": r"(?i)(?<![A-Za-z0-9._%+-])[a-z0-9._%+-]{2,64}\x20?(?:@|[\[(]at[\])]|\x20at\x20)\x20?"
    r"[a-z0-9-]{2,63}(?:\x20?(?:\.|[\[(]dot[\])]|\x20dot\x20)\x20?[a-z0-9-]{2,63}){1,4}",
}
KINDS = (*STRICT, *LOOSE)
CONTEXT_CHARS = 30
#: At most 255, with any number of leading zeros.
OCTET = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

#: Words that announce personal data, and words that announce other numbers.
PERSONAL_WORDS = ("phone", "call", "tel", "mobile", "fax", "contact", "card", "ssn", "email", "mail", "reach")
OTHER_WORDS = ("order", "version", "isbn", "page", "price", "total", "section", "date", "year", "since", "look")
#: Bound on the labelled examples that the trees see.
TRAINING_ROWS = 3_000
#: Share of selected spans that must be right on unseen examples.
PRECISION = 0.98


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The check digit of a number of at most 19 digits fits."""
    padded = F.lpad(digits, 19, "0")
    doubled = F.lit("0246813579")  # the digit sum of twice 0 to 9
    total = F.lit(0)
    for place in range(1, 20):
        digit = F.substring(padded, place, 1).cast("int")
        total = total + (digit if place % 2 else F.substr(doubled, digit + 1, F.lit(1)).cast("int"))
    return total % 10 == 0


def _is_strict(kind: Column, value: Column) -> Column:
    """The span is of a strict kind and passes that kind's checks."""
    n_digits = F.char_length(_digits(value))
    return (
        F.when(kind == "email", True)
        .when(kind == "ip", value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"))
        .when((kind == "card") & n_digits.between(16, 19), passes_luhn(_digits(value)))
        .when(kind == "phone", n_digits.between(8, 15))
        .otherwise(False)
    )


def candidate_spans(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Every match of every pattern: ``doc_id, kind, start, end, value, before, after``.

    ``kind`` is an index into :data:`KINDS`.  A document without matches gives
    one row with a null ``kind``.
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("_text"))
    spelled = r"(?:[\[(]at[\])]|\x20at\x20)\x20?[a-z0-9-]{2,63}\x20?(?:\.|[\[(]dot[\])]|\x20dot\x20)"
    may_match = F.col("_text").rlike(rf"(?i)[0-9]|@|{spelled}")
    searched = rows.withColumn("_text", F.when(may_match, F.col("_text")))
    for kind, pattern in (STRICT | LOOSE).items():
        searched = searched.withColumn(f"_{kind}", F.regexp_extract_all("_text", F.lit(pattern), F.lit(0)))
        found = F.size(f"_{kind}") > 0
        searched = searched.withColumn(f"_{kind}_gaps", F.when(found, F.split("_text", pattern)))

    def located(kind: str) -> Column:
        gaps = F.col(f"_{kind}_gaps")
        return F.when(gaps.isNotNull(), F.transform(f"_{kind}", lambda value, i: F.struct(
            F.lit(KINDS.index(kind)).alias("kind"), i.alias("nth"), F.char_length(gaps[i]).alias("gap"),
            value.alias("value"), F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
            F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
        )))

    matches = F.flatten(F.array_compact(F.array(*[located(k) for k in KINDS])))
    # One partition holds all matches of a document, for the steps that follow too.
    exploded = searched.select("doc_id", F.xxhash64("_text").alias("_of"), F.explode_outer(matches).alias("_m"))
    exploded = exploded.select("doc_id", "_of", "_m.*").repartition("doc_id")
    # Rows up to the same match, so that each copy of a repeated document adds the same length.
    up_to_here = Window.partitionBy("doc_id", "_of", "kind").orderBy("nth").rangeBetween(Window.unboundedPreceding, 0)
    copies = F.count_if(F.col("nth") == 0).over(up_to_here)
    so_far = F.sum(F.col("gap") + F.char_length("value")).over(up_to_here)
    return exploded.withColumn("end", (so_far / copies).cast("int")).select(
        "doc_id", "kind", (F.col("end") - F.char_length("value")).alias("start"), "end", "value", "before", "after"
    )


def features() -> dict[str, Column]:
    """Format and context features of a candidate with ``value, before, after``."""
    value, around = F.col("value"), F.lower(F.concat_ws(" ", "before", "after"))
    near = F.lower(F.right(F.col("before"), F.lit(14)))
    return {
        "n_chars": F.char_length(value),
        "n_digits": F.char_length(_digits(value)),
        "n_groups": F.size(F.split(value, "[^0-9]+")),
        "is_card": F.when(F.char_length(_digits(value)).between(16, 19), passes_luhn(_digits(value))),
        "has_plus": value.startswith("+"),
        "has_brackets": value.contains("("),
        "has_slash": value.contains("/"),
        "has_dot": value.contains("."),
        "has_hyphen": value.contains("-"),
        "has_letters": value.rlike("[A-Za-z]"),
        "spelled_dot": value.rlike(r"(?i)[\[(\x20]dot[\])\x20]"),
        "bracketed_at": value.rlike(r"(?i)[\[(]at[\])]|@"),
        "like_date": value.rlike(r"^(?:19|20)[0-9]{2}[-/.\x20]|[-/.\x20](?:19|20)[0-9]{2}$"),
        "first_digit": F.coalesce(F.left(_digits(value), F.lit(1)).try_cast("int"), F.lit(-1)),
        "personal_word": reduce(or_, [near.contains(w) for w in PERSONAL_WORDS]),
        "other_word": reduce(or_, [near.contains(w) for w in OTHER_WORDS]),
        "personal_word_around": reduce(or_, [around.contains(w) for w in PERSONAL_WORDS]),
    }


def _assembled(candidates: DataFrame) -> DataFrame:
    columns = {f"f_{name}": F.coalesce(c.cast("double"), F.lit(0.0)) for name, c in features().items()}
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(candidates.withColumns(columns))


def labelled_candidates(spark: SparkSession, rows: int = TRAINING_ROWS, seed: int = 11) -> DataFrame:
    """Made-up candidates with their ``label``, 1 for personal data: ``value, before, after, label``.

    Personal: phone numbers in several national layouts, card and social
    security numbers, addresses spelled out.  Not personal: dates, year ranges,
    versions, book and order numbers, amounts, long numbers with a wrong check digit.  Digits alone are personal
    if the words before them say so.
    """
    def draw(name: str, below: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), F.lit(name), F.col("id")), F.lit(below))

    a, b, c, d = (draw(n, 9000) + 1000 for n in "abcd")
    small, year, month, day = draw("small", 900) + 100, draw("year", 130) + 1900, draw("month", 12) + 1, draw("day", 28) + 1
    name = F.element_at(F.array(*[F.lit(w) for w in ("anna.meyer", "jsmith", "lee42", "info")]), (draw("name", 4) + 1).cast("int"))
    host = F.element_at(F.array(*[F.lit(w) for w in ("example", "mail-box", "post", "uni")]), (draw("host", 4) + 1).cast("int"))
    # Card numbers with a right and with a wrong check digit.
    account = F.concat(F.element_at(F.array(F.lit("4"), F.lit("5")), (draw("brand", 2) + 1).cast("int")), F.format_string("%d%d%d%d", small, b, c, small))
    fitting = F.filter(F.array(*[F.lit(str(i)) for i in range(10)]), lambda digit: passes_luhn(F.concat(account, digit)))[0]
    card = F.concat(account, fitting)
    no_card = F.concat(account, F.pmod(fitting.cast("int") + 1 + draw("off", 9), F.lit(10)).cast("string"))

    def grouped(digits: Column, mark: str) -> Column:
        return F.regexp_replace(digits, r"([0-9]{4})(?=[0-9])", f"$1{mark}")

    personal = [
        F.format_string("(%d) 555-%d", small, a), F.format_string("%d-555-%d", small, a), F.format_string("0%d 555 %d", small, a),
        F.format_string("+%d %d %d", day, small, a * 10), grouped(card, "-"), grouped(card, " "), card,
        F.format_string("%d-%02d-%d", small, day, a), F.format_string("%s at %s dot com", name, host),
        F.format_string("%s [at] %s [dot] org", name, host), F.format_string("%s [at] %s.org", name, host),
        F.format_string("%s(at)%s.com", name, host),
    ]
    other = [
        F.format_string("%d-%02d-%02d", year, month, day), F.format_string("%02d/%02d/%d", day, month, year),
        F.format_string("%d-%d", year, year + 4), F.format_string("%d.%d.%d", month, small, a), F.format_string("978-3-%d-%d-%d", day, b * 10, month),
        F.format_string("%d%02d%02d-%d", year, month, day, small), F.format_string("%d %d", small, small + 7),
        F.format_string("%d.%d.00", small, draw("cents", 900) + 100), F.format_string("look at %s. then", host),
        F.format_string("%s at %s.then", F.lit("arrived"), host), grouped(no_card, "-"), grouped(no_card, " "), no_card,
    ]
    either = F.format_string("%d%d", a, b * 100)
    shapes = F.array(*personal, *other, either, either)
    shape = draw("shape", len(personal) + len(other) + 2)
    label = (shape < len(personal)) | (shape == len(personal) + len(other))
    told = F.when(label, F.array(*map(F.lit, PERSONAL_WORDS))).otherwise(F.array(*map(F.lit, OTHER_WORDS)))
    word = F.element_at(told, (draw("word", len(PERSONAL_WORDS)) + 1).cast("int"))
    tells = (shape >= len(personal) + len(other)) | (draw("tells", 2) == 0)
    return spark.range(0, rows, 1, 1).select(
        "id", F.element_at(shapes, (shape + 1).cast("int")).alias("value"),
        F.concat(F.lit("and then the "), F.when(tells, word).otherwise("rest"), F.lit(" ")).alias("before"),
        F.lit(" was there.").alias("after"), label.cast("double").alias("label"),
    )


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees and the score from which a candidate is selected."""

    trees: GBTClassificationModel
    threshold: float

    def select(self, candidates: DataFrame) -> DataFrame:
        """``candidates`` with a column ``selected``."""
        scored = self.trees.transform(_assembled(candidates))
        score = vector_to_array("probability")[1]
        return scored.select(*candidates.columns, (score >= self.threshold).alias("selected"))


def train_span_model(labelled: DataFrame, precision: float = PRECISION, seed: int = 11) -> SpanModel:
    """Fit trees on three quarters of ``labelled`` and calibrate the threshold on the rest.

    The threshold is the lowest score at and above which ``precision`` of the
    unseen candidates are personal.  If there is none, nothing is selected.
    """
    rows = _assembled(labelled).select("features", "label", (F.pmod(F.xxhash64("id"), F.lit(4)) == 0).alias("unseen")).cache()
    trees = GBTClassifier(maxIter=8, maxDepth=4, stepSize=0.3, seed=seed).fit(rows.where("not unseen"))
    scored = trees.transform(rows.where("unseen")).select("label", vector_to_array("probability")[1].alias("score"))
    above = Window.orderBy(F.col("score").desc())  # one row per example, and those are bounded
    reached = scored.withColumn("right", F.avg("label").over(above)).where(F.col("right") >= precision)
    threshold = reached.agg(F.min("score")).first()[0]
    rows.unpersist()
    return SpanModel(trees, 2.0 if threshold is None else threshold)


def find_personal_data(documents: DataFrame, model: SpanModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Personal data per document: ``doc_id, spans``.

    ``spans`` is an array of ``kind`` (an index into :data:`KINDS`), ``start``
    and ``end`` in code points, ``end`` exclusive, sorted.  Well-formed spans
    always stay; the trees select further ones among the loose candidates that
    overlap none of them.  Null and empty texts have no spans, and rows that
    share an id are reported as one document, with the spans of a repeated text once.
    """
    spans = candidate_spans(documents, doc_id, text)
    kind = F.element_at(F.array(*map(F.lit, KINDS)), F.col("kind") + 1)
    strict = spans.withColumn("strict", F.coalesce(_is_strict(kind, F.col("value")), F.lit(False)))
    in_order = Window.partitionBy("doc_id").orderBy("start", "end")
    taken_before = F.max(F.when(F.col("strict"), F.col("end"))).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    backwards = Window.partitionBy("doc_id").orderBy(F.col("start").desc(), F.col("end").desc())
    taken_after = F.min(F.when(F.col("strict"), F.col("start"))).over(backwards.rowsBetween(Window.unboundedPreceding, -1))
    free = (F.coalesce(taken_before, F.lit(0)) <= F.col("start")) & (F.coalesce(taken_after, F.col("end")) >= F.col("end"))
    chosen = model.select(strict.withColumn("free", free & (F.col("kind") >= len(STRICT))))
    stays = F.col("strict") | (F.col("free") & F.col("selected"))
    return chosen.groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.when(stays, F.struct("kind", "start", "end")))).alias("spans")
    )
