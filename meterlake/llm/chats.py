"""Convert email- and forum-style threads into chats, stripping quoted text.

Lines are grouped by quote level (the number of ``>`` markers). Passages are normalised and hashed so that a quote
still matches its source after being shortened or rewrapped. The source of the outermost quote is the parent message.
Threads are never collected in one place: every step joins or aggregates individual messages or passages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_union,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    format_string,
    inline,
    lag,
    last,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from meterlake.llm.corpus import let, null_to_empty, get_shuffle_partitions
from meterlake.operators.frames import (
    Workspace,
    with_columns_no_pushdown,
    materialize,
    iterate_until_converged,
)

# ChatML template for one turn, formatted with its role and content.
TURN_FORMAT = "<|im_start|>%s\n%s<|im_end|>\n"
_QUOTE_PREFIX_PATTERN = r"^ {0,3}>[> \t]*"
# Matches a line such as "On Monday, Kim wrote:" directly above a quote.
_ATTRIBUTION_PATTERN = r"(?m)^.* wrote:[ \t]*\n(?=\n? {0,3}>)"
_MAX_TURN = 2**63 - 1


def link_replies(messages: DataFrame) -> DataFrame:
    """Link each message (``conv_id``, ``turn``, ``role``, ``text``) to its parent and strip its quotes.

    A passage's source is the first message in the thread that contains it unquoted. A message's parent is the earlier
    message that contributes the most text to its outermost matched quote, whose depth is returned as ``quote_level``.
    Ties go to the later message. Without a matched quote, the parent is the previous message. ``reply_to`` is the
    parent's turn.

    The first reply to a message continues its ``branch``, and each later reply starts a new one. ``position`` is the
    0-based index within a branch. ``content`` is the text with all quotes, matched or not, and their attribution lines
    removed. Lines inside a triple-backtick code fence are never treated as quotes.

    Rows with a null ``conv_id`` form one thread, null turns sort last, null roles become ``unknown`` and null texts
    become empty. Long texts are parsed in full. Rows are deduplicated, and distinct messages with the same turn are
    ordered by a hash of their role and text. Other columns are ignored.
    """
    with Workspace() as workspace:
        # Shuffle only keys and hashes until branch positions are known, then join the text back in.
        parsed = workspace.store(_parse_messages(messages))
        links = workspace.store(
            _with_previous_message(workspace.store(_assign_range_buckets(parsed)))
            .join(_find_quoted_messages(parsed, workspace), "message", "left")
            .select(
                "message",
                "stretch",
                coalesce("original", "previous").alias("parent"),
                "quote_level",
            )
        )
        branch_positions = _with_branches(links)
        contents = materialize(parsed.drop("passages"))
    linked = contents.dropDuplicates(["message"]).join(branch_positions, "message")
    return linked.select(
        "message.conv_id",
        nullif("message.turn", lit(_MAX_TURN)).alias("turn"),
        "role",
        "content",
        nullif("parent.turn", lit(_MAX_TURN)).alias("reply_to"),
        "quote_level",
        xxhash64("head").alias("branch"),
        "position",
    )


def format_chats(messages: DataFrame, max_turns: int = 64) -> DataFrame:
    """Build one chat per branch from :func:`link_replies`, as ``messages`` in reply order and as ChatML ``text``.

    Branches are split into a new ``part`` every ``max_turns`` messages to bound row size. Each chat also includes its
    ``first_turn``, the turn it ``continues``, its message count (``n_turns``) and its count of quote-based links
    (``n_quote_links``). Messages with no unquoted text are kept with empty content. In ``text``, any ``<|`` within a
    message is escaped so that it cannot be mistaken for a ChatML turn delimiter.
    """

    def format_turn(message: Column) -> Column:
        role, content = (
            replace(message[name], lit("<|"), lit("< |"))
            for name in ("role", "content")
        )
        return format_string(TURN_FORMAT, role, content)

    turn = struct(
        "position", struct("turn", "role", "content").alias("message"), "reply_to"
    )
    return (
        link_replies(messages)
        .groupBy(
            "conv_id", "branch", F.expr(f"position DIV {int(max_turns)}").alias("part")
        )
        .agg(
            sort_array(collect_list(turn)).alias("turns"),
            count("quote_level").alias("n_quote_links"),
        )
        .selectExpr(
            "conv_id",
            "branch",
            "part",
            "turns[0].message.turn AS first_turn",
            "turns[0].reply_to AS continues",
            "bigint(size(turns)) AS n_turns",
            "n_quote_links",
            "turns.message AS messages",
        )
        .withColumn("text", array_join(transform("messages", format_turn), ""))
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each row into a ``message`` key (sorts in thread order), ``role``, ``content`` and hashed ``passages``."""
    role = coalesce("role", lit("unknown"))
    text = null_to_empty("text")
    turn = coalesce(col("turn").cast("long"), lit(_MAX_TURN))
    message_key = struct(
        "conv_id", turn.alias("turn"), xxhash64(role, text).alias("digest")
    )
    unquoted = array_join(
        F.filter("lines", lambda line: line["level"] == 0)["body"], "\n"
    )
    passages = transform(
        array_distinct("lines.level"), lambda level: _hash_passages(col("lines"), level)
    )
    keyed = messages.select(
        message_key.alias("message"), role.alias("role"), text.alias("text")
    )
    return with_columns_no_pushdown(keyed, lines=_parse_lines(col("text"))).select(
        "message",
        "role",
        btrim(unquoted, lit(" \t\n")).alias("content"),
        flatten(passages).alias("passages"),
    )


def _parse_lines(text: Column) -> Column:
    """Split text into lines, each with its quote ``level`` and its ``body`` without the quote prefix."""

    def parse_section(section: Column, index: Column) -> Column:
        def parse_line(line: Column) -> Column:
            quote_prefix = when(
                index % 2 == 0, regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0)
            ).otherwise("")
            return let(
                quote_prefix,
                lambda prefix: struct(
                    regexp_count(prefix, lit(">")).alias("level"),
                    substr(line, length(prefix) + 1).alias("body"),
                ),
            )

        return transform(split(section, "\n"), parse_line)

    cleaned = regexp_replace(
        replace(text, lit("\r\n"), lit("\n")), _ATTRIBUTION_PATTERN, ""
    )
    # Odd-indexed sections are inside a code fence.
    return flatten(
        transform(split(concat(lit("\n"), cleaned), "\n(?=```)"), parse_section)
    )


def _hash_passages(lines: Column, level: Column) -> Column:
    """Return the ``hash`` and length (``chars``) of each passage at a quote ``level``: each sentence and the full text.

    Only lowercased letters and digits are hashed. Sentences can span line breaks, but end at a blank line or a line
    at another quote level. Multi-line sentences are also hashed line by line, so that partial quotes still match.
    """

    def build_passage(kind: str, content: Column) -> Column:
        digest = xxhash64(lit(kind), content)
        return struct(
            level.alias("level"), digest.alias("hash"), length(content).alias("chars")
        )

    def remove(text: Column, substring: str) -> Column:
        return replace(text, lit(substring))

    def replace_with_period(text: Column, delimiter: str) -> Column:
        return replace(text, lit(delimiter), lit("."))

    def split_passages(normalised: Column) -> Column:
        sentences = split(remove(replace_with_period(normalised, "\n\n"), "\n"), r"\.")
        line_fragments = split(replace_with_period(normalised, "\n"), r"\.")
        parts = array_union(
            line_fragments,
            when(normalised.contains("\n"), sentences).otherwise(array()),
        )
        full_passage = build_passage("whole", remove(remove(normalised, "."), "\n"))
        passages = array_append(
            transform(parts, lambda part: build_passage("part", part)), full_passage
        )
        return F.filter(passages, lambda passage: passage["chars"] > 0)

    text = array_join(
        transform(lines, lambda line: when(line["level"] == level, line["body"])),
        "\n",
        "",
    )
    # Remove spaces first so that the regex has few matches left to replace.
    compact = replace_with_period(
        replace_with_period(remove(lower(btrim(text, lit("\n"))), " "), "!"), "?"
    )
    return let(regexp_replace(compact, r"[^\p{L}\p{N}.\n]+", ""), split_passages)


def _find_quoted_messages(parsed: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the parent (``original``) and ``quote_level`` of each ``message`` with a matched quote.

    A duplicated message scales the character counts of all its candidates equally, so the result is unaffected.
    """
    passages = parsed.select("message", "message.conv_id", inline("passages"))
    # Materialize so that Spark can split the skewed join when a whole thread quotes the same passage.
    passage_sources = workspace.store(
        passages.filter("level = 0")
        .groupBy("conv_id", "hash")
        .agg(F.min("message").alias("original"))
    )
    return (
        passages.filter("level > 0")
        .alias("quote")
        .join(
            passage_sources.alias("own"),
            F.expr("quote.conv_id <=> own.conv_id AND quote.hash = own.hash"),
        )
        .filter("original < message")
        .groupBy("message", "level", "original")
        .agg(F.sum("chars").alias("chars"))
        .groupBy("message")
        .agg(F.max(struct(-col("level"), "chars", "original", "level")).alias("best"))
        .selectExpr("message", "best.original", "best.level AS quote_level")
    )


def _assign_range_buckets(parsed: DataFrame) -> DataFrame:
    """Assign each distinct ``message`` a range bucket (``stretch``). Buckets are similar in size even if turns tie."""
    partitioned = (
        parsed.select("message")
        .distinct()
        .repartitionByRange(get_shuffle_partitions(parsed), "message")
    )
    return partitioned.withColumn("stretch", spark_partition_id())


def _range_bucket_window() -> WindowSpec:
    return Window.partitionBy("message.conv_id", "stretch").orderBy("message")


def _with_previous_message(messages: DataFrame) -> DataFrame:
    """Add the ``previous`` message. Each range bucket is sorted separately; only its bounds are sorted thread-wide."""
    within_bucket = messages.withColumn(
        "previous", lag("message").over(_range_bucket_window())
    ).filter("previous IS NOT NULL")
    buckets = messages.groupBy("message.conv_id", "stretch")
    bucket_bounds = buckets.agg(
        F.min("message").alias("first"), F.max("message").alias("last")
    )
    previous_bucket_last = lag("last").over(
        Window.partitionBy("conv_id").orderBy("stretch")
    )
    return within_bucket.union(
        bucket_bounds.select("first", "stretch", previous_bucket_last)
    )


def _with_branches(links: DataFrame) -> DataFrame:
    """Add the ``head`` of each message's branch and the message's ``position`` relative to it.

    Runs of consecutive messages on the same branch are numbered in a single pass, which resolves most threads.
    Branches that span several runs are then resolved by pointer jumping.
    """

    def jump_pointers(state: DataFrame) -> DataFrame:
        pointers = state.select(
            col("message").alias("head"),
            struct("head", "position", "changed").alias("onward"),
        )
        updates = {
            "head": "onward.head",
            "position": "position + onward.position",
            "changed": "onward.changed",
        }
        updated = state.filter("changed").join(pointers, "head")
        updated = updated.withColumns(
            {name: F.expr(expr) for name, expr in updates.items()}
        ).drop("onward")
        return state.filter("NOT changed").unionByName(updated)

    replies = links.filter("parent IS NOT NULL").groupBy(col("parent").alias("above"))
    first_replies = replies.agg(F.min("message").alias("message"))
    window = _range_bucket_window()
    is_run_start = coalesce(col("above") != lag("message").over(window), lit(True))
    run_start = when(col("opens_run"), struct("message", "above", "number"))
    initial_state = (
        links.join(first_replies, "message", "left")
        .withColumns({"number": row_number().over(window), "opens_run": is_run_start})
        .withColumn("run", last(run_start, ignorenulls=True).over(window))
        .selectExpr(
            "message",
            "parent",
            "quote_level",
            "coalesce(run.above, run.message) AS head",
            "number - run.number + bigint(run.above IS NOT NULL) AS position",
            "run.above IS NOT NULL AS changed",
        )
    )
    return iterate_until_converged(initial_state, jump_pointers)
