"""Personal data in texts, found and redacted with native Spark expressions only.

Four formats are certain: e-mail addresses, IPv4 addresses, payment cards (checked by their
check digit) and international phone numbers.  Two generators also propose everything that
looks like a number or an address in any notation.  Gradient-boosted trees learn which shapes and
contexts personal data has.  They don't see what defines the certain formats (a plus sign, ``@``),
and also learn from the certain numbers written in other ways, so that they know personal data by
its looks in any notation.

Proposals that no certain format matches are unlabelled, not wrong: some are personal data too.
The score of a proposal is therefore divided by the mean score of held-out certain ones, which gives
the probability that it is personal data, and the threshold keeps that high enough among those accepted.

Shape and context are coded in 12 bits, so training data are at most 4096 codes with counts
and the trained model is a list of accepted codes, however large the corpus is.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.columns import let
from marketlens.llm.storage import saved

KINDS = ("email", "ip", "card", "phone")
# Possessive quantifiers keep matching linear and free of recursion on very long texts; a match
# starts at a run's first character or where the last match ended, as nothing else can succeed.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
IP_VALID = r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])?(?:\.|$)){4}$"
CARD = r"[0-9](?:[ -]?[0-9]){15,}+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
NUMBER = r"[+(]?[0-9][0-9 ().-]{5,40}[0-9]"
ADDRESS = r"[A-Za-z0-9._%+-]{1,64}+ ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]{1,63}+(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]{1,63}+){1,8}+"
CONTEXT = r"(?i)(?:mail|phone|tel|call|contact|card|fax|mobile|address|reach|ip)"
#: Splits texts at matches; a noncharacter, exchanged for its neighbour where a text has it.
MARK, OTHER_MARK = "﷐", "﷑"
PRECISION = 0.9  # expected share of personal data among accepted proposals
FOUND = "array<struct<kind:string,start:bigint,end:bigint,match:string,before:string>>"


def matches(text: Column, pattern: str, kind: str) -> Column:
    """Leftmost non-overlapping matches: kind, start, end (code points), the match, and 24 characters before it."""
    marked = F.regexp_replace(text, pattern, f"{MARK}$0{MARK}")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(False).alias("inside"), F.lit("").alias("before"),
                     F.array().cast(FOUND).alias("found"))

    def step(state: Column, part: Column) -> Column:
        end = state["at"] + F.length(part)
        span = F.struct(F.lit(kind).alias("kind"), state["at"].alias("start"), end.alias("end"),
                        part.alias("match"), state["before"].alias("before"))
        return F.struct(end.alias("at"), (~state["inside"]).alias("inside"), F.right(part, F.lit(24)).alias("before"),
                        F.when(state["inside"], F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

    return let(marked, lambda m: F.when(
        F.contains(m, F.lit(MARK)), F.aggregate(F.split(m, MARK), start, step, lambda s: s["found"])
    ).otherwise(start["found"]))


def digits_of(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def check_digit_holds(digits: Column) -> Column:
    """Whether every second digit from the right, doubled, and the others add up to a multiple of ten."""
    values = F.reverse(F.split(digits, "")).cast("array<int>")
    weighted = F.transform(values, lambda d, k: F.when(k % 2 == 0, d).when(d > 4, d * 2 - 9).otherwise(d * 2))
    return F.aggregate(weighted, F.lit(0), lambda total, d: total + d) % 10 == 0


def certain(text: Column) -> Column:
    """Spans of the four certain formats, by kind, then start."""
    count = lambda s: F.length(digits_of(s["match"]))
    none = F.array().cast(FOUND)
    return F.concat(
        F.when(F.contains(text, F.lit("@")), matches(text, EMAIL, "email")).otherwise(none),
        F.filter(matches(text, IP, "ip"), lambda s: s["match"].rlike(IP_VALID)),
        F.filter(matches(text, CARD, "card"), lambda s: count(s).between(16, 19) & check_digit_holds(digits_of(s["match"]))),
        F.when(F.contains(text, F.lit("+")), F.filter(matches(text, PHONE, "phone"), lambda s: count(s).between(8, 15))
               ).otherwise(none))


def notations(span: Column) -> Column:
    """The match without the signs that mark certain formats, and for phone numbers also without the country code."""
    plain = F.regexp_replace(F.regexp_replace(span["match"], r"^(?:\+|00)", ""), r" ?(?:@|\(at\)|\[at\]) ?", "")
    return F.array(F.regexp_replace(plain, r" ?(?:\(dot\)|\[dot\]) ?", "."),
                   F.when(F.startswith(span["match"], F.lit("+")), F.regexp_replace(plain, r"^[0-9]{1,3}[ .-]?(?=[(0-9])", "")))


def code(match: Column, before: Column) -> Column:
    """Shape and context in 12 bits: digits (3), separators (3), brackets, letters, edge, context word, groups, long words."""
    count = F.length(digits_of(match))
    digits = (F.when(count < 7, 0).when(count < 9, 1).when(count < 12, 2).when(count < 14, 3)
              .when(count < 16, 4).when(count < 20, 5).otherwise(6))
    flags = [F.contains(match, F.lit("-")), F.contains(match, F.lit(" ")), F.contains(match, F.lit(".")),
             match.rlike(r"[()]"), match.rlike("[A-Za-z]"), before.rlike("[A-Za-z0-9]$"), before.rlike(CONTEXT),
             match.rlike(r"[0-9]{5}"), match.rlike(r"\.[A-Za-z]{2,6}$")]
    return sum((F.shiftleft(flag.cast("int"), k + 3) for k, flag in enumerate(flags)), digits)


def proposals(text: Column, known: Column) -> Column:
    """What the generators propose: kind, start, end, codes of its notations, and whether a certain span touches it."""
    none = F.array().cast(FOUND)
    found = F.concat(matches(text, NUMBER, "number"), F.when(
        text.rlike(r"@|\(at\)|\[at\]"), matches(text, ADDRESS, "address")).otherwise(none))
    return F.transform(found, lambda p: F.struct(
        p["kind"].alias("kind"), p["start"].alias("start"), p["end"].alias("end"),
        F.transform(F.array_compact(notations(p)), lambda m: code(m, p["before"]).cast("int")).alias("codes"),
        F.exists(known, lambda s: (s["start"] < p["end"]) & (p["start"] < s["end"])).alias("known")))


def candidates(text: Column) -> Column:
    """The certain spans of a text, and the proposals."""
    text = F.replace(F.coalesce(text, F.lit("")), F.lit(MARK), F.lit(OTHER_MARK))
    return let(text, lambda t: let(certain(t), lambda known: F.struct(
        known.alias("certain"), proposals(t, known).alias("proposed"))))


def accepted_codes(docs: DataFrame, precision: float = PRECISION) -> list[int]:
    """Codes of shape and context whose boosted score passes the calibrated threshold.

    A tenth of the documents (by hash) is held out to learn which score certain spans get.  The
    threshold is the lowest score at which proposals from there up are expected to be personal data
    in at least ``precision`` of all cases.
    """
    rows = (docs.select((F.xxhash64("text") % 10 == 0).alias("held_out"), F.explode(candidates(F.col("text"))["proposed"]).alias("p"))
            .select("held_out", F.col("p.known").alias("known"), "p.codes"))
    # Other notations are examples only where the span is certain.
    codes = F.when(F.col("known"), F.col("codes")).otherwise(F.slice("codes", 1, 1))
    counts = saved(rows.select("held_out", F.explode(codes).alias("code"), F.col("known").cast("double").alias("label"))
                   .groupBy("held_out", "code", "label").agg(F.count("*").cast("double").alias("weight")), "pii-counts")
    features = [f"f{k}" for k in range(10)]

    def with_features(df: DataFrame) -> DataFrame:
        bits = [F.col("code").bitwiseAND(7)] + [F.shiftright("code", k).bitwiseAND(1) for k in range(3, 12)]
        df = df.select("*", *[b.cast("double").alias(f) for b, f in zip(bits, features)])
        return VectorAssembler(inputCols=features, outputCol="features").transform(df)

    train = counts.where("not held_out").coalesce(1)
    labels = {r.label for r in train.select("label").distinct().collect()}
    if labels != {0.0, 1.0}:
        # Nothing to learn from, or nothing but certain spans to tell apart.
        return []
    model = GBTClassifier(maxIter=10, maxDepth=5, weightCol="weight", seed=1).fit(with_features(train))
    scored = model.transform(with_features(counts.groupBy("code").agg(
        F.sum(F.expr("weight * (1 - label)")).alias("unlabelled"), F.sum(F.expr("weight * label")).alias("certain"),
        F.sum(F.expr("if(held_out, weight * label, 0)")).alias("held_out"))))
    table = scored.select("code", "unlabelled", "certain", "held_out", vector_to_array("probability")[1].alias("score")).collect()
    weigh = "held_out" if any(r.held_out for r in table) else "certain"
    usual = sum(r.score * r[weigh] for r in table) / sum(r[weigh] for r in table)
    table.sort(key=lambda r: -r.score)
    total = personal = 0.0
    best = None
    for k, row in enumerate(table):
        total, personal = total + row.unlabelled, personal + row.unlabelled * min(1.0, row.score / usual)
        if personal >= precision * total and (k + 1 == len(table) or table[k + 1].score < row.score):
            best = row.score
    return sorted(r.code for r in table if best is not None and r.score >= best and r.certain)


def find_personal_data(docs: DataFrame, precision: float = PRECISION) -> DataFrame:
    """``docs`` with a column ``spans`` (kind, start, end in code points): certain spans by kind, then accepted proposals.

    NULL and empty texts have no spans; repeated rows are each searched; an existing column
    ``spans`` is replaced; other columns stay as they are.  Without any certain span in the
    corpus there is nothing to learn from, and no proposal is accepted.
    """
    codes = accepted_codes(docs.select("text"), precision)
    listed = F.split(F.lit(",".join(map(str, codes)) or "-1"), ",").cast("array<int>")
    new = lambda found: F.filter(found["proposed"], lambda p: ~p["known"] & F.array_contains(listed, p["codes"][0]))
    return docs.withColumn("spans", let(candidates(F.col("text")), lambda found: F.concat(
        F.transform(found["certain"], _span), F.transform(new(found), _span))))


def _span(s: Column) -> Column:
    return F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; of overlapping spans the first counts."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, s: Column) -> Column:
        before = text.substr((state["at"] + 1).cast("int"), (s["start"] - state["at"]).cast("int"))
        mark = F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))
        return F.when(s["start"] < state["at"], F.struct(F.greatest(state["at"], s["end"]).alias("at"), state["parts"].alias("parts"))
                      ).otherwise(F.struct(s["end"].alias("at"), F.concat(state["parts"], F.array(before, mark)).alias("parts")))

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(ordered, start, step, lambda s: F.concat(
        F.array_join(s["parts"], ""), text.substr((s["at"] + 1).cast("int"), F.length(text)))))


def redact(docs: DataFrame, precision: float = PRECISION) -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in brackets, such as ``[EMAIL]``.

    Masked texts are searched once more, as a number may only be told from its neighbour once
    that is gone.  Texts without personal data stay as they are, NULL included.
    """
    marked = find_personal_data(docs.withColumnsRenamed({"spans": "_own_spans"}), precision)
    again = let(masked(F.col("text"), F.col("spans")), lambda t: masked(t, certain(t)))
    out = marked.withColumn("text", F.when(F.size("spans") > 0, again).otherwise(F.col("text")))
    return out.select(*[F.col("_own_spans").alias("spans") if c == "spans" else F.col(c) for c in docs.columns])


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts of the certain formats, their digest, and all spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*KINDS))
    return found.select("doc_id", *map(of, KINDS), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
