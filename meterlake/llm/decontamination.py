"""Detect benchmark contamination in a corpus, including items whose numbers, names or units were changed.

Benchmark items and documents are normalized into templates: lowercase tokens without punctuation, with every number,
name and unit replaced by a typed placeholder (a slot). Template n-grams are joined on their hashes, and nearby hits
are grouped into an occurrence of an item. Slot values are then compared: a reparameterised question repeats a name
or unit wherever the original item does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    exists,
    explode,
    expr,
    get,
    greatest,
    inline,
    isnotnull,
    lag,
    least,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from meterlake.llm.corpus import (
    unique_column_name,
    let,
    null_to_empty,
    read_table,
    row_key,
)
from meterlake.operators.frames import with_columns_no_pushdown, materialize
from meterlake.operators.joins import Lookup

_TOKEN_PATTERN = r"\p{L}[\p{L}\p{M}]*+|\p{N}(?:[\p{N}.,]*\p{N})?"
# Template placeholders for each slot type. All other tokens are represented by their hashes.
_NUMBER, _UNIT, _NAME = 1, 2, 3

# Numbers that are commonly spelled out.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, money and temperature; plurals ending in "s" also match.
UNIT_WORDS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile acre hectare
    milligram gram kilogram ounce pound ton tonne milliliter millilitre liter litre cup pint quart gallon
    second minute hour day week month year cent dollar euro rupee peso degree
""".split()
# Unit abbreviations and units without a regular plural.
UNIT_FORMS = "mm cm km ft inch inches foot feet mg kg oz lb lbs ml mph kph yen usd eur gbp percent".split()
# Common sentence-initial words, which are not treated as names even when capitalized.
SENTENCE_START_WORDS = """
    a after all an and are as at before but by calculate can did do does during each every find for from given he her
    his how i if in is it its let no not now of on or she since so some suppose that the their then there these they
    this those to was we were what when where which while who why will with you your
""".split()


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_coverage: float = 0.7,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add each document's ``matches`` against ``benchmark`` (``item_id``, ``text``) and a ``contaminated`` flag.

    A match is an occurrence whose n-grams cover at least ``min_tokens`` tokens of an item, or ``min_coverage`` of a
    short item. It contains the ``item_id``, the document token range from ``start`` to ``end`` (exclusive), its
    ``coverage`` of the item, and a ``kind``:

    - ``verbatim``: all slot values equal the item's;
    - ``reparameterised``: values differ, but names and units are substituted consistently. Numbers are not checked
      for consistency, since two numbers in an item may be equal by coincidence;
    - ``edited``: substitutions are inconsistent, but at most a quarter of the slots differ;
    - ``lookalike``: the same template with unrelated values. This is the only kind not counted as contamination.

    An item shorter than ``window`` tokens only matches a document that contains nothing else. Null and empty texts
    never match, and long texts are not truncated. Ids may be null or duplicated in either input, and duplicate rows
    get the same result. Existing columns with the output names are overwritten.
    """
    if window < 1:
        raise ValueError("A window has at least one token.")
    key_column = unique_column_name(docs, "key")
    occurrences_column = unique_column_name(docs, "found")
    keyed = docs.withColumn(key_column, row_key(docs, id_column, text_column))
    doc_ngrams = _build_ngrams(
        keyed.select(col(key_column).alias("doc"), col(text_column).alias("text")),
        window,
    )
    benchmark_lookup = Lookup(_build_benchmark_ngrams(benchmark, window), ["hash"])
    # Prefilter on hashes, which stay broadcastable for far larger benchmarks than slots do, so only hits are shuffled.
    hash_lookup = Lookup(benchmark_lookup.table.select("hash").distinct(), ["hash"])
    hits = benchmark_lookup.join(
        hash_lookup.join(doc_ngrams.select("doc", "start", "hash"))
    )
    meets_threshold = (col("covered") >= min_tokens) | (col("coverage") >= min_coverage)
    occurrences = _group_hits_into_occurrences(hits, window).filter(meets_threshold)
    doc_occurrences = occurrences.groupBy("doc").agg(
        collect_list(struct("item_id", "start", "end", "coverage", "slots"))
    )

    joined = keyed.join(
        materialize(doc_occurrences.toDF(key_column, occurrences_column)),
        key_column,
        "left",
    )
    classified = let(
        _tokenize(text_column),
        lambda tokens: transform(
            occurrences_column, lambda x: _classify_occurrence(x, tokens)
        ),
    )
    matches = when(
        isnotnull(occurrences_column), let(classified, _drop_overlapping_matches)
    ).otherwise(array())
    matched = with_columns_no_pushdown(joined.drop("matches"), matches=matches).drop(
        key_column, occurrences_column
    )
    return matched.withColumn(
        "contaminated", exists("matches", lambda match: match["kind"] != "lookalike")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows flagged by :func:`with_contamination`, preserving the input columns."""
    packed = docs.select(
        struct("*").alias("row"),
        col(id_column).alias("doc_id"),
        col(text_column).alias("text"),
    )
    return (
        with_contamination(packed, benchmark).filter("NOT contaminated").select("row.*")
    )


def _tokenize(text_column: str) -> Column:
    return regexp_extract_all(null_to_empty(text_column), lit(_TOKEN_PATTERN), 0)


def _placeholder_or_hash(token: Column, lower: Column) -> Column:
    """Encode a template token. Mixed-case words are names regardless of position, as a passage can appear anywhere."""
    units = [*UNIT_WORDS, *(f"{unit}s" for unit in UNIT_WORDS), *UNIT_FORMS]
    return (
        when(((token >= "0") & (token < ":")) | lower.isin(NUMBER_WORDS), _NUMBER)
        .when(lower.isin(units), _UNIT)
        .when(
            (token != lower)
            & ~lower.isin(SENTENCE_START_WORDS)
            & (token != upper(token)),
            _NAME,
        )
        .otherwise(xxhash64(lower))
    )


def _build_ngrams(texts: DataFrame, window: int) -> DataFrame:
    """Explode ``text`` into one row per n-gram, with its ``start``, ``hash`` and full ``tokens`` and ``template``."""
    tokenized = (
        with_columns_no_pushdown(texts, tokens=_tokenize("text"))
        .drop("text")
        .filter(size("tokens") > 0)
    )
    lower_tokens = transform("tokens", lambda token: F.lower(token))
    templates = with_columns_no_pushdown(
        tokenized, template=zip_with("tokens", lower_tokens, _placeholder_or_hash)
    )
    starts = sequence(lit(0), greatest(size("template") - window, lit(0)))
    terms = [get("template", col("start") + offset) for offset in range(window)]
    non_slot_count = sum(
        coalesce(~term.between(_NUMBER, _NAME), lit(False)).cast("int")
        for term in terms
    )
    # An n-gram that is mostly slots would match any numeric table or list of names, so require a literal match.
    literal_hash = xxhash64(
        F.lower(array_join(F.slice("tokens", col("start") + 1, window), " "))
    )
    ngram_hash = when(2 * non_slot_count >= window, xxhash64(*terms)).otherwise(
        literal_hash
    )
    return templates.withColumn("start", explode(starts)).withColumn("hash", ngram_hash)


def _build_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    """Build n-grams for each ``form`` of an item: the original, and a lowercase variant to catch lowercased copies."""
    variants = benchmark.select(
        "item_id", explode(array("text", F.lower("text"))).alias("text")
    ).distinct()
    ngram_tokens = transform(
        sequence("start", least(col("start") + window, size("tokens")) - 1),
        lambda index: struct(
            index.alias("place"),
            col("template")[index].alias("type"),
            F.lower(col("tokens")[index]).alias("value"),
        ),
    )
    return _build_ngrams(variants.withColumn("form", xxhash64("text")), window).select(
        "hash",
        "item_id",
        "form",
        size("tokens").alias("item_tokens"),
        col("start").alias("item_start"),
        ngram_tokens.alias("cells"),
    )


def _group_hits_into_occurrences(hits: DataFrame, window: int) -> DataFrame:
    """Group hits with a similar offset (``shift``) from the item, tolerating word insertions and deletions."""
    group_keys = ["doc", "item_id", "form", "item_tokens"]
    shift_window = Window.partitionBy(*group_keys).orderBy("shift")
    is_new_occurrence = coalesce(
        col("shift") - lag("shift").over(shift_window) >= window, lit(True)
    )
    position = col("place") + col("shift")
    slot = when(
        col("type").between(_NUMBER, _NAME),
        struct(position.alias("position"), "type", "value"),
    )
    return (
        hits.select(
            *group_keys, expr("start - item_start").alias("shift"), inline("cells")
        )
        .distinct()
        .withColumn("is_new", is_new_occurrence)
        .withColumn("occurrence", count_if("is_new").over(shift_window))
        .groupBy(*group_keys, "occurrence")
        .agg(
            size(collect_set("place")).alias("covered"),
            F.min(position).alias("start"),
            F.max(position + 1).alias("end"),
            collect_list(slot).alias("slots"),
        )
        .withColumn("coverage", expr("covered / item_tokens"))
    )


def _classify_occurrence(occurrence: Column, tokens: Column) -> Column:
    """Replace an occurrence's ``slots`` with a ``kind``, derived by comparing the item's and the document's values."""

    def bind_slot(slot: Column) -> Column:
        def singularize_unit(value: Column) -> Column:
            return when(
                slot["type"] == _UNIT, regexp_replace(value, "s$", "")
            ).otherwise(value)

        doc_value = F.lower(tokens[slot["position"]])
        return struct(
            slot["type"].alias("type"),
            singularize_unit(slot["value"]).alias("old"),
            singularize_unit(doc_value).alias("new"),
        )

    def classify(bindings: Column) -> Column:
        changed_count = size(
            F.filter(bindings, lambda binding: binding["old"] != binding["new"])
        )
        substitutions = array_distinct(
            F.filter(bindings, lambda binding: binding["type"] != _NUMBER)
        )
        old_count, new_count = (
            size(array_distinct(substitutions[side])) for side in ("old", "new")
        )
        return (
            when(changed_count == 0, "verbatim")
            .when(least(old_count, new_count) == size(substitutions), "reparameterised")
            .when(4 * changed_count <= size(bindings), "edited")
            .otherwise("lookalike")
        )

    return occurrence.withField(
        "kind", let(transform(occurrence["slots"], bind_slot), classify)
    ).dropFields("slots")


def _drop_overlapping_matches(matches: Column) -> Column:
    """Deduplicate an item's overlapping matches by highest coverage, since both variants can match one passage."""

    def has_better_overlap(match: Column) -> Column:
        return exists(
            matches,
            lambda other: other["item_id"].eqNullSafe(match["item_id"])
            & (other["start"] < match["end"])
            & (match["start"] < other["end"])
            & (other["coverage"] > match["coverage"]),
        )

    return sort_array(
        array_distinct(F.filter(matches, lambda match: ~has_better_overlap(match)))
    )


def document_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of leaked benchmark items and highest-coverage match."""
    docs = read_table(spark, input_dir, "documents").select("doc_id", "text")
    annotated = with_contamination(docs, read_table(spark, input_dir, "benchmark"))
    leaks = F.filter("matches", lambda match: match["kind"] != "lookalike")
    fields = ("coverage", "item_id", "kind")
    best_match = array_max(
        transform(
            leaks, lambda match: struct(*(match[name].alias(name) for name in fields))
        )
    )
    return annotated.select(
        "doc_id",
        "contaminated",
        size(array_distinct(leaks["item_id"])).cast("long").alias("n_items"),
        coalesce(best_match["coverage"], lit(0.0)).alias("coverage"),
        best_match["item_id"].alias("item_id"),
        best_match["kind"].alias("kind"),
    )
