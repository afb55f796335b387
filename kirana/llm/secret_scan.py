"""Secrets in text: known forms, and strings that look random to a Markov model.

Three patterns find the known forms. Beyond them, two Markov models over
characters, one of random strings and one of ordinary names, judge every long
token: it holds a secret where its characters, or those of a long stretch
between separators, follow each other as they do in random strings. So a name or
path joined to a secret does not hide it. Both models are counted from labelled
samples: phrases of the corpus written as paths, slugs, constants and names with
dates, versions and numbers in them, and values known to be random. Everything
runs as Spark expressions.

Offsets come without a Python matcher: a text split at a pattern gives the gaps
between its matches, and gaps and matches in turn add up to positions. They are
added up by a window over the matches, so a text with very many costs no more
for each.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kirana.llm.tables import given_id, hashed_texts, read_documents

# Kind: pattern, the group that must be long enough, and its least length. The
# patterns match from the left without overlap; short matches are dropped after.
KNOWN_FORMS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
LEAST_LENGTH = 20  # characters of what the models judge
TOKEN = rf"[A-Za-z0-9+/_=-]{{{LEAST_LENGTH},}}"
SEPARATORS = "+/_=-"
PHRASE = r"[A-Za-z]+(?: [A-Za-z]+){2,5}"
SAMPLE_DOCUMENTS = 5_000  # the models learn from so many
SAMPLE_PER_LABEL = 20_000  # distinct strings of each kind that they may learn from
# How names continue after their words: dates, versions, numbers and the alphabet.
ENDINGS = """
    2019/07/21 2008-11-30 2020-06-15-083000 19991231 2017/04 20180524 2-10-3 1_4_0 3 2 7 12 python3 x86_64 utf-8 iso-8859-1 mp3 h264 windows10
    1234567890 0123456789 9876543210 1000000000000 00000000000000000000 3141592653589793 20-7946-0958 0800-555-0199 978-3-16-148410-0 chapter12
    figure-3 table_7 4-2 1920x1080 640x480 page2 v2 2nd 1st 90s 24h 500 404 65536 1024 2048 16-9 50000 2005 1987 2010s
    ABCDEFGHIJKLMNOPQRSTUVWXYZ
""".split()
CLASSES = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", SEPARATORS)
CLASS_WEIGHT = 20  # how many sightings of a character its class counts for
MOST_EVIDENCE = 2.0  # log-likelihood ratio of one pair at most, either way
LEAST_RATIO = 0.5  # mean log-likelihood ratio per pair of characters

MATCHES = "array<struct<rank: int, gap: int, length: int, value: string>>"


def matches(text: str) -> Column:
    """All matches of the known forms and tokens, each after the gap before it.

    ``rank`` is the pattern's place in ``KNOWN_FORMS``; tokens come last. Each
    pattern's last gap has no match.
    """

    def parts(rank: int, pattern: str, group: int) -> Column:
        pieces = F.arrays_zip(
            F.split(text, pattern, -1).alias("gap"),
            F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
            F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
        )
        measured = F.transform(pieces, lambda p: F.struct(F.lit(rank), F.length(p["gap"]), F.length(p["match"]), p["value"]))
        return F.when(F.rlike(text, F.lit(pattern)), measured.cast(MATCHES)).otherwise(F.array().cast(MATCHES))

    patterns = [*KNOWN_FORMS.values(), (TOKEN, 0, LEAST_LENGTH)]
    return F.concat(*(parts(rank, pattern, group) for rank, (pattern, group, _) in enumerate(patterns)))


def labelled_strings(documents: DataFrame, most: int = SAMPLE_PER_LABEL) -> DataFrame:
    """Samples for the models: ``value`` and whether it is ``random``.

    They come from the ``SAMPLE_DOCUMENTS`` documents with the smallest hashes.
    Ordinary strings are phrases written as names are, random ones the values of
    the known forms and hashes written in base64. A corpus without phrases gives none.
    """
    texts = hashed_texts(documents)
    sample = texts.select("doc_id", "text_hash").orderBy(F.xxhash64("doc_id", "text_hash"), "doc_id", "text_hash").limit(SAMPLE_DOCUMENTS)
    texts = texts.join(F.broadcast(sample.distinct()), ["doc_id", "text_hash"])  # SAMPLE_DOCUMENTS rows at most
    values = F.concat(*(F.regexp_extract_all("text", F.lit(p), F.lit(g)) for p, g, _ in KNOWN_FORMS.values()))

    def least(found: Column) -> DataFrame:
        value = texts.select(F.explode(found).alias("value")).where(F.length("value") >= 10).distinct()
        return value.orderBy(F.xxhash64("value"), "value").limit(most)

    phrases = least(F.regexp_extract_all("text", F.lit(PHRASE), F.lit(0))).withColumn("choice", F.xxhash64("value"))

    def one_of(values: list[Column], bits: int) -> Column:
        return F.element_at(F.array(*values), (F.pmod(F.shiftright("choice", bits), F.lit(len(values))) + 1).cast("int"))

    joined = [F.translate("value", " ", separator) for separator in "/-_"]
    written = one_of([*joined, F.upper(joined[-1]), F.replace(F.initcap("value"), F.lit(" "), F.lit(""))], 0)
    ordinary = phrases.select(F.concat(written, one_of([F.lit(c) for c in "/-_"], 16), one_of([F.lit(e) for e in ENDINGS], 32)).alias("value"))
    random = phrases.select(F.rtrim(F.base64(F.unhex(F.sha2("value", 256))), F.lit("=")).alias("value"))
    return ordinary.withColumn("random", F.lit(False)).union(random.union(least(values)).withColumn("random", F.lit(True)))


def likelihood_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio, random over ordinary, of each pair of ASCII characters.

    The entry of characters a, b is at 128 * a + b. Only pair counts leave the
    executors. A pair that is rare in the samples is judged by how characters of
    its classes follow each other. Without samples all pairs are equally likely.
    """
    characters = F.transform(F.split("value", ""), lambda c: F.ascii(c))
    following = F.slice(characters, F.lit(2), F.greatest(F.size(characters), F.lit(1)))
    counted = samples.select("random", F.explode(F.zip_with(characters, following, lambda a, b: a * 128 + b)).alias("pair")).where("pair is not null").groupBy("random", "pair").count()
    of_class = {ord(c): own for own in CLASSES for c in own}
    pairs, firsts = {True: Counter(), False: Counter()}, {True: Counter(), False: Counter()}  # of characters and of their classes
    for row in counted.collect():  # at most as many as there are pairs
        a, b = divmod(row["pair"], 128)
        if a in of_class and b in of_class:
            for first, second in ((a, b), (of_class[a], of_class[b])):
                pairs[row["random"]][first, second] += row["count"]
                firsts[row["random"]][first] += row["count"]
    ratios = [0.0] * 128 * 128
    if not pairs[True] or not pairs[False]:
        return ratios

    def chance(side: bool, a: int, b: int) -> float:
        own, next_ = of_class[a], of_class[b]
        alike = (pairs[side][own, next_] + 1) / (firsts[side][own] + len(CLASSES)) / len(next_)
        return (pairs[side][a, b] + CLASS_WEIGHT * alike) / (firsts[side][a] + CLASS_WEIGHT)

    for a in of_class:
        for b in of_class:
            ratio = math.log(chance(True, a, b) / chance(False, a, b))
            most = 0.0 if a == b else MOST_EVIDENCE  # a run of one character is not random
            ratios[128 * a + b] = max(-MOST_EVIDENCE, min(most, ratio))
    return ratios


def looks_random(value: Column, ratios: Column) -> Column:
    """Whether characters follow each other as in random strings, in the token or a stretch of it.

    A stretch has ``LEAST_LENGTH`` characters or more and runs from one separator,
    or the token's start, to another or the end. It may hold further separators,
    as random strings in base64 do. One pass finds the best: ``sum`` is how far
    the ratios so far exceed the least, ``low`` the smallest sum at a start far
    enough back, and ``near`` has the starts that are still too close.
    """
    begin = F.struct(
        F.lit(0).alias("at"),
        F.lit(-1).alias("last"),
        F.lit(True).alias("starts"),
        F.lit(0.0).alias("sum"),
        F.lit(float("inf")).alias("low"),
        F.array().cast("array<struct<at: int, sum: double>>").alias("near"),
        F.lit(False).alias("found"),
    )

    def add(state: Column, character: Column) -> Column:
        code, separates = F.ascii(character), F.lit(SEPARATORS).contains(character)
        ratio = F.element_at(ratios, state["last"] * 128 + code + 1) - LEAST_RATIO
        total = F.when(state["last"] >= 0, state["sum"] + ratio).otherwise(0.0)
        far = F.filter(state["near"], lambda start: start["at"] <= state["at"] - LEAST_LENGTH)
        low = F.when(separates, F.least(state["low"], F.array_min(F.transform(far, lambda start: start["sum"])))).otherwise(state["low"])
        near = F.when(separates, F.filter(state["near"], lambda start: start["at"] > state["at"] - LEAST_LENGTH)).otherwise(state["near"])
        own = F.array(F.struct(state["at"].alias("at"), total.alias("sum")))
        return F.struct(
            (state["at"] + 1).alias("at"),
            code.alias("last"),
            separates.alias("starts"),
            total.alias("sum"),
            low.alias("low"),
            F.when(state["starts"], F.concat(near, own)).otherwise(near).alias("near"),
            (state["found"] | separates & (state["sum"] >= low)).alias("found"),
        )

    return F.aggregate(F.split(F.concat(value, F.lit("=")), ""), begin, add, lambda state: state["found"])


def scan(documents: DataFrame, ratios: list[float]) -> DataFrame:
    """Secrets of every whole text.

    Returns per input row ``doc_id``, ``n_assign``, ``n_access``, ``n_hex``,
    ``base_sha256`` of the known forms' spans, ``spans`` of all secrets and
    ``n_random``, how many only the models found. Spans read kind:start:end in
    code points, by start, joined by commas. A null or empty text has none.
    Repeated rows are each reported; other columns are ignored.
    """
    # A literal string, so that the plan holds one constant instead of 16384 expressions.
    table = F.split(F.lit(",".join(f"{r:.5g}" for r in ratios)), ",").cast("array<double>")
    kinds = [*KNOWN_FORMS, "random"]
    texts, key = hashed_texts(documents), ["doc_id", "text_hash"]

    met = texts.select(*key, F.posexplode(matches("text")).alias("position", "match")).select(*key, "position", "match.*")
    met = met.repartition(*key).dropDuplicates([*key, "position"])  # rows equal in id and text
    end = F.sum(F.col("gap") + F.coalesce("length", F.lit(0))).over(Window.partitionBy(*key, "rank").orderBy("position"))
    known = F.col("rank") < len(KNOWN_FORMS)
    least = F.element_at(F.array(*(F.lit(least) for *_, least in KNOWN_FORMS.values()), F.lit(LEAST_LENGTH)), F.col("rank") + 1)
    placed = met.withColumn("end", end).withColumn("start", F.col("end") - F.col("length")).where(F.length("value") >= least)

    # Tokens that overlap a known form are part of it.
    line = Window.partitionBy(*key).orderBy("start", "rank")
    ended = F.max(F.when(known, F.col("end"))).over(line.rowsBetween(Window.unboundedPreceding, -1))
    back = Window.partitionBy(*key).orderBy(F.desc("start"), F.desc("rank"))  # a frame that runs to the end would be read anew for each row
    begins = F.min(F.when(known, F.col("start"))).over(back.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(ended <= F.col("start"), F.lit(True)) & F.coalesce(begins >= F.col("end"), F.lit(True))
    spans = placed.withColumn("apart", apart).withColumn("secret", F.when(known, True).when(F.col("apart"), looks_random(F.col("value"), table)))
    name = F.element_at(F.array(*(F.lit(kind) for kind in kinds)), F.col("rank") + 1)
    span = F.struct("start", "rank", F.concat_ws(":", name, "start", "end").alias("span"))
    spans = spans.where("secret").groupBy(*key).agg(
        *(F.count_if(F.col("rank") == rank).alias(f"n_{kind}") for rank, kind in enumerate(kinds)),
        F.array_sort(F.collect_list(F.when(known, span))).alias("base"),
        F.array_sort(F.collect_list(span)).alias("all"),
    )

    def listed(column: str) -> Column:
        return F.coalesce(F.array_join(F.transform(column, lambda s: s["span"]), ","), F.lit(""))

    def count(kind: str) -> Column:
        return F.coalesce(f"n_{kind}", F.lit(0)).cast("long").alias(f"n_{kind}")

    return texts.select(*key).join(spans, key, "left").select(
        given_id(), *map(count, KNOWN_FORMS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("all").alias("spans"), count("random")
    )


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all stored documents, with models learnt from the same texts."""
    documents = read_documents(spark, data_dir)
    return scan(documents, likelihood_ratios(labelled_strings(documents)))
