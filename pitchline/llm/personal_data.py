"""Personal data in texts: formats that prove themselves, and doubtful candidates judged by boosted trees.

Generators with high recall propose spans. E-mail addresses, network addresses, payment cards and international phone
numbers that pass their own check are taken as they are. For the rest (other number groups, long random-looking
strings), gradient-boosted trees learn from the checked candidates how format and surroundings tell personal data from
other strings, and a threshold with a wanted precision on held-back rows selects the spans.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchline.llm.common import broadcast_if_small, stored

#: Kinds in the order of results. Repeats are possessive and start at the edge of a run, so long runs cost linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++)(?:\.[0-9]++)(?:\.[0-9]++)",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "number": r"(?<![0-9A-Za-z+.])\(?[0-9][0-9() .-]{5,22}[0-9](?![0-9A-Za-z])",
    "secret": r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9_-]{20,}+",
}
CHECKED = ("email", "ip", "card", "phone")
_KEY_WORD = "(?i)(token|key|secret|password|passwd)"
_NUMBER_WORD = r"(?i)\b(phone|telephone|tel|mobile|cell|fax|call|ssn|social security|passport)\b[^0-9]*$"
#: National phone numbers in three groups or in five pairs, and social security numbers.
_NATIONAL = r"^(\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}|0[1-9]([ .-][0-9]{2}){4}|[0-9]{3}-[0-9]{2}-[0-9]{4})$"
_SPANS = "array<struct<start:int,end:int,value:string,before:string>>"


def spans(text: str, pattern: str) -> Column:
    """Leftmost matches that do not overlap, with their place in code points and up to 24 characters before them.

    ``text``: a column's name. The places are sums over the pieces between the matches.
    """
    quoted = "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return F.expr(f"""
        aggregate(
          filter(arrays_zip(split({text}, {quoted}, -1), regexp_extract_all({text}, {quoted}, 0)), x -> x.`1` is not null),
          cast(named_struct('upto', 0, 'found', array()) as struct<upto:int,found:{_SPANS}>),
          (a, x) -> cast(named_struct(
            'upto', a.upto + length(x.`0`) + length(x.`1`),
            'found', concat(a.found, array(named_struct(
              'start', a.upto + length(x.`0`), 'end', a.upto + length(x.`0`) + length(x.`1`), 'value', x.`1`,
              'before', right(x.`0`, 24))))) as struct<upto:int,found:{_SPANS}>),
          a -> a.found)""")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    def weighed(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return digit - F.when(digit > 9, 9).otherwise(0)

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda s, i: s + weighed(i))
    return total % 10 == 0


def _passes(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("long") <= 255, F.lit(False)))
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(kind == "email")  # its pattern is its check; the kinds behind "phone" have none


def candidates() -> Column:
    """All spans proposed for ``text``, by kind in order, with whether they passed the check of their kind."""
    needs = {"email": F.col("text").contains("@"), "phone": F.col("text").contains("+")}

    def proposed(order: int, kind: str) -> Column:
        found = F.when(needs.get(kind, F.col("text").rlike("[0-9]")), spans("text", PATTERNS[kind]))
        return F.transform(F.coalesce(found, F.array().cast(_SPANS)), lambda s: F.struct(
            s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind"),
            s["value"].alias("value"), s["before"].alias("before"), _passes(kind, s["value"]).alias("passed")))

    return F.concat(*[proposed(order, kind) for order, kind in enumerate(PATTERNS)])


def _features() -> dict[str, Column]:
    """Format and surroundings of a candidate ``c``. Its check and the words that give labels are left out."""
    value, before = F.col("c.value"), F.lower("c.before")

    def count(characters: str) -> Column:
        return F.length(F.regexp_replace(value, f"[^{characters}]", ""))

    columns = {
        "size": F.length(value), "digits": count("0-9"), "letters": count("A-Za-z"), "capitals": count("A-Z"),
        "marks": count("() -"), "dots": count("."), "plus": count("+"), "at": count("@"),
        "groups": F.size(F.split(value, "[^A-Za-z0-9]+")), "quoted": before.rlike("[\"']$"),
        "assigned": before.rlike("[=:]\\s*[\"']?$"),
        "card_word": before.rlike("card|visa|account|iban"), "mail_word": before.rlike("mail|contact"),
        "net_word": before.rlike("host|server|addr"), "number_before": before.rlike("[0-9]\\s?$"),
    }
    return {name: column.cast("double") for name, column in columns.items()}


def _label() -> Column:
    """Whether a candidate ``c`` shows signs of personal data; null where its kind cannot tell.

    A run of digits too short or too long for a card may still be another number, so it is no counterexample.
    """
    kind, value, before = F.col("c.kind"), F.col("c.value"), F.col("c.before")
    card_size = F.length(F.regexp_replace(value, "[^0-9]", "")).between(12, 19)
    address = value.rlike(r"^[0-9]+(\.[0-9]+){3}$") & _passes("ip", value)
    number = value.rlike(_NATIONAL) | before.rlike(_NUMBER_WORD) | _passes("card", value) | address
    return (F.when(kind == "secret", before.rlike(_KEY_WORD)).when(kind == "number", number)
            .when((kind != "card") | card_size, F.col("c.passed")))


def _labelled(found: DataFrame) -> DataFrame:
    """Every candidate with a label, equal ones as one row with their number as ``weight``; a quarter is ``held_back``."""
    draw = F.pmod(F.xxhash64("c.value", "c.before"), F.lit(4))
    rows = found.select((draw == 0).alias("held_back"), _label().cast("double").alias("label"),
                        *[f.alias(name) for name, f in _features().items()]).where("label is not null")
    return rows.groupBy(rows.columns).agg(F.count(F.lit(1)).cast("double").alias("weight")).orderBy(rows.columns)


def _train(found: DataFrame, precision: float):
    """(trees, threshold) from all labelled candidates; None if they do not show both classes.

    Labels: whether a candidate passed the check of its kind; for number groups, whether they have a known national
    format or a word such as "phone" before them; for random-looking strings, whether a word such as "password" stands
    before them. A quarter of the rows is held back to find the lowest score with the precision.
    """
    rows = stored(_labelled(found), "labelled-candidates")
    if rows.select("label").distinct().count() < 2:
        return None
    rows = VectorAssembler(inputCols=list(_features()), outputCol="features").transform(rows)
    trees = GBTClassifier(maxIter=8, maxDepth=4, stepSize=0.3, seed=1, weightCol="weight").fit(rows.where("not held_back"))
    held_back = trees.transform(rows.where("held_back"))
    score = F.round(vector_to_array("probability")[1], 2)
    right = wrong = 0
    threshold = 1.0
    for value, label, n in sorted(held_back.groupBy(score, "label").agg(F.sum("weight")).collect(), reverse=True):  # 101 scores
        right, wrong = right + n * label, wrong + n * (1 - label)
        if right >= precision * (right + wrong):
            threshold = value
    return trees, threshold


def find_personal_data(docs: DataFrame, keep: list[str], precision: float = 0.95) -> DataFrame:
    """``keep`` columns of documents (text) and ``found``: spans (start, order, end, kind), sorted.

    Places are code points, the end exclusive. Spans that passed their check are always there. Number groups and
    random-looking strings are there if the trees select them and they overlap none of those. Null and empty texts have
    none; a kept null text comes back empty. Copies and repeated rows get the same spans. An input column named ``found`` is replaced.
    """
    held = [F.col(f"`{c}`") for c in keep if c != "found"]
    proposed = stored(docs.withColumn("text", F.coalesce("text", F.lit("")))
                      .select(*held, F.xxhash64("text").alias("_key"), candidates().alias("_all")), "candidates")
    each = proposed.select("_key", F.explode("_all").alias("c"))
    model = _train(each, precision)
    plain = "array<struct<start:int,order:int,end:int,kind:string>>"

    def short(s: Column) -> Column:
        return F.struct(s["start"].alias("start"), s["order"].alias("order"), s["end"].alias("end"), s["kind"].alias("kind"))

    sure = F.transform(F.filter("_all", lambda s: s["passed"]), short).cast(plain)
    if model is None:
        return proposed.select(*held, F.array_sort(sure).alias("found"))
    trees, threshold = model
    doubtful = each.where(F.col("c.kind").isin("number", "secret")).select("_key", "c", *[
        f.alias(name) for name, f in _features().items()])
    scored = trees.transform(VectorAssembler(inputCols=list(_features()), outputCol="features").transform(doubtful))
    selected = stored(scored.where(vector_to_array("probability")[1] >= threshold).groupBy("_key")
                      .agg(F.collect_set(short(F.col("c"))).alias("_more")), "selected-candidates")
    more = F.filter(F.coalesce("_more", F.array().cast(plain)), lambda s: ~F.exists(
        "_sure", lambda other: (other["start"] < s["end"]) & (s["start"] < other["end"])))
    return (proposed.withColumn("_sure", sure).join(broadcast_if_small(selected), "_key", "left")
            .select(*held, F.array_sort(F.concat("_sure", more)).alias("found")))
