"""Quality rules for texts: repetition, and how far a text's characters and common words are from its language's."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.frames import stored
from eventide.llm.spans import small
from eventide.session import read_table

#: A text fails with fewer words, or with a larger percentage of words in repeated windows of so many words.
FEWEST_WORDS, REPEATED_PERCENT, WINDOW = 10, 20, 5
#: Characters are counted by these classes; what none of them matches is mostly letters.
CLASSES = {"symbols": r"[#*$%&|<>]", "capitals": r"\p{Lu}", "digits": r"\p{Nd}", "marks": r"[\p{P}&&[^#*%&]]"}
#: The most frequent words of a language that texts are compared by.
COMMON_WORDS = 24
#: Largest Jensen-Shannon distances of a good text, and the characters and words from which on they say something.
CHARS_APART, WORDS_APART = 0.25, 0.45
ENOUGH_CHARS, ENOUGH_WORDS = 100, 50

_WORD = r"[^\x20\x09-\x0D]+"


def _neighbours_equal(entries: Column, field: str) -> Column:
    """Entries of a sorted array whose `field` equals that of the entry before or after."""

    def keep(x: Column, i: Column) -> Column:
        return (F.get(entries, i - 1)[field] == x[field]) | (F.get(entries, i + 1)[field] == x[field])

    return F.filter(entries, lambda x, i: F.coalesce(keep(x, i), F.lit(False)))


def _bound(value: Column, use) -> Column:
    """`use(value)` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Number of words that lie in a window of `window` words found twice or more in the array `words`.

    Windows are compared by hashes first, then word by word.
    """

    def hashed(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - window)
        return F.transform(starts, lambda i: F.xxhash64(*[hashes[i + k] for k in range(window)]))

    def spelled(entries: Column) -> Column:
        return F.transform(entries, lambda e: F.struct(F.slice(words, e["at"] + 1, F.lit(window)).alias("key"), e["at"].alias("at")))

    def covered(starts: Column) -> Column:
        step = F.transform(starts, lambda at, i: F.least(F.coalesce(F.get(starts, i + 1) - at, F.lit(window)), F.lit(window)))
        return F.aggregate(step, F.lit(0), lambda total, n: total + n)

    def counted(hashes: Column) -> Column:
        alike = F.transform(hashes, lambda h, i: F.struct(h.alias("key"), i.alias("at")))
        for more in (lambda e: e, spelled):
            alike = _bound(F.sort_array(more(alike)), lambda e: _neighbours_equal(e, "key"))
        # Most texts repeat no window, which costs no sorting to find out.
        repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(repeats, _bound(F.sort_array(F.transform(alike, lambda e: e["at"])), covered)).otherwise(0)

    hashes = _bound(F.transform(words, lambda w: F.xxhash64(w)), hashed)
    return F.when(F.size(words) > window, _bound(hashes, counted)).otherwise(0)


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two arrays of counts; NULL if either has none."""

    def shares(counts: Column) -> Column:
        total = F.aggregate(counts, F.lit(0.0), lambda t, n: t + n)
        return F.when(total > 0, _bound(total, lambda t: F.transform(counts, lambda n: n / t)))

    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    parts = F.zip_with(shares(p), shares(q), lambda a, b: (part(a, b) + part(b, a)) / 2)
    # Rounding may leave a sum just below zero.
    return F.sqrt(F.abs(F.aggregate(parts, F.lit(0.0), lambda t, x: t + x)))


def _common_words(docs: DataFrame, k: int) -> DataFrame:
    """The `k` most frequent words of each `lang`, as an array."""
    words = docs.where("lang IS NOT NULL").select("lang", F.explode(F.regexp_extract_all("text", F.lit(_WORD), F.lit(0))).alias("word"))
    order = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    top = words.groupBy("lang", "word").count().withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= k)
    return top.groupBy("lang").agg(F.sort_array(F.collect_list("word")).alias("common"))


def _measured(docs: DataFrame, common: DataFrame) -> DataFrame:
    """Counts per document, without its text."""
    text = F.coalesce("text", F.lit(""))
    split = docs.withColumns({"text": text, "words": F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)), "lines": F.split(text, "\n")})
    found = {name: F.regexp_count("text", F.lit(pattern)) for name, pattern in CLASSES.items()}
    said = split.join(small(common), "lang", "left").select(
        "doc_id",
        "lang",
        F.length("text").alias("n_chars"),
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        *[n.cast("bigint").alias(name) for name, n in found.items()],
        (F.size("lines") - 1).alias("line_ends"),
        _bound(F.filter("lines", lambda line: line.rlike(_WORD)), lambda own: F.size(own) - F.size(F.array_distinct(own)))
        .cast("bigint").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("bigint").alias("n_repeat_words"),
        _bound(
            F.filter("words", lambda w: F.array_contains("common", w)),
            lambda known: F.transform("common", lambda w: F.size(F.filter(known, lambda own: own == w)).cast("double")),
        ).alias("known"),
    )
    blanks = F.col("n_chars") - F.col("word_chars") - F.col("line_ends")
    counts = [*map(F.col, CLASSES), F.col("line_ends"), blanks]
    rest = F.col("n_chars") - reduce(Column.__add__, counts)
    other = F.col("n_words") - F.aggregate("known", F.lit(0.0), lambda t, n: t + n)
    return said.withColumns({
        "chars": F.array(*[c.cast("double") for c in (*counts, rest)]),
        "known": F.concat("known", F.array(other)),
    })


def quality(docs: DataFrame) -> DataFrame:
    """Figures and a verdict for each row of `docs` (`doc_id`, `text`, `lang`; other columns are ignored).

    - `n_words` (separated by ASCII white space), `word_chars` and `n_symbols`;
    - `n_dup_lines`, lines with a word that equal an earlier line;
    - `n_repeat_words`, words in windows of five that the text holds twice or more;
    - `base_failed`: fewer than 10 words, or more than 20 % of them repeated in that way;
    - `chars_apart` and `words_apart`: Jensen-Shannon distances between the text and all texts of its language, by classes
      of characters and by the language's most frequent words. NULL if there is too little text to tell;
    - `kept`: the text did not fail, and neither distance is too large.

    A NULL text counts as empty and fails. Texts with a NULL `lang` are compared with all texts, by characters only.
    Repeated rows and NULL ids are rows like others.
    """
    docs = docs.select("doc_id", "text", "lang")
    rows = stored(_measured(docs, stored(_common_words(docs, COMMON_WORDS), "common")), "measured")

    def total(column: str, bins: int) -> Column:
        return F.array(*[F.sum(F.get(column, F.lit(i))) for i in range(bins)]).alias(f"_all_{column}")

    sums = [total("chars", len(CLASSES) + 3), total("known", COMMON_WORDS + 1)]
    # The row for NULL comes from all texts; their common words differ, so they have none in common.
    languages = rows.where("lang IS NOT NULL").groupBy("lang").agg(*sums)
    everything = rows.agg(sums[0]).select(F.lit(None).cast("string").alias("lang"), "_all_chars", F.lit(None).cast("array<double>").alias("_all_known"))
    references = small(stored(languages.union(everything), "languages").withColumnRenamed("lang", "_lang"))
    compared = rows.join(references, rows["lang"].eqNullSafe(F.col("_lang")), "left")
    known = F.filter("_all_known", lambda n: n.isNotNull())
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))
    judged = compared.select(
        "doc_id", "n_words", "word_chars", F.col("symbols").alias("n_symbols"), "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        F.when(F.col("n_chars") >= ENOUGH_CHARS, jensen_shannon(F.col("chars"), F.col("_all_chars"))).alias("chars_apart"),
        F.when(F.col("n_words") >= ENOUGH_WORDS, jensen_shannon(F.col("known"), known)).alias("words_apart"),
    )
    near = (F.coalesce("chars_apart", F.lit(0.0)) <= CHARS_APART) & (F.coalesce("words_apart", F.lit(0.0)) <= WORDS_APART)
    kept = (~F.col("base_failed") & near).alias("kept")
    columns = judged.columns
    return judged.select(*columns[:7], kept, *columns[7:])


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality figures of all rows of the table `documents`."""
    return quality(read_table(spark, tables, "documents"))
