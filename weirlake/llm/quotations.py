"""Chat formatting by quotation linking, using only built-in Spark functions.

In email and forums, a reply quotes its parent with a ``>`` prefix, and older messages with nested
prefixes. Quotes are duplicate text, but they also reveal the reply structure. Quoted passages are
normalized, hashed and joined to their source messages; the quotes are then removed and the messages
sorted in reply order.

Every grouping key starts with the conversation id, so short conversations need only one shuffle for
all steps. Long conversations run the same steps in slices distributed across the cluster.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    contains,
    first,
    flatten,
    floor,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    md5,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from weirlake.llm.cluster import checkpoint
from weirlake.llm.reply_order import order_replies, order_short_replies
from weirlake.operators.joins import join_parent
from weirlake.operators.ordered import OrderedGroups, count_before, previous_non_null
from weirlake.storage.scratch import discard

# Consecutive lines with the same quote prefix, each followed by text.
_QUOTED_PASSAGE = r"(?md)^([ \t]*+>[> \t]*+).++(?:\n\1(?![> \t]).++)*+"
_QUOTE_PREFIX = r"(?md)^[> \t]+"
_QUOTED_LINE = r"(?md)^[ \t]*+>.*+\n?"
# A line such as "On Monday, Ann wrote:" that introduces a quote.
_ATTRIBUTION = (
    r"(?md)^(?=.*+(?<=:)\n++[ \t]*+>).*?\b(?:wrote|a écrit|schrieb|escribió).*+\n++"
)
_OTHER_SENTENCE_ENDS = "[!?。！？]"
_IGNORED_CHARACTERS = r"[^a-z.\n\p{L}\p{N}]++"

# (partition keys, sort keys) for the message and unit windows.
_MESSAGE_WINDOW_KEYS = ("conv_id",), ("turn", "digest")
_UNIT_WINDOW_KEYS = ("conv_id", "hash"), ("number", "is_own")

_OUTPUT_COLUMNS = (
    "conv_id",
    "position",
    "depth",
    "turn",
    "reply_to",
    "role",
    "text",
    "quotes",
)


def link_quotations(
    messages: DataFrame, min_characters: int = 4, short_conversation: int = 256
) -> DataFrame:
    """Return one row per message, with quotes removed and its position in the reply tree added.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``. The result adds:

    - ``quotes``: the source ``turn`` of each resolved quote ``level``. Each sentence and line casts
      a length-weighted vote for the latest earlier message in the conversation that contains it
      unquoted, ignoring case, punctuation and line breaks. The message with the most votes is
      selected if it has at least ``min_characters``; ties go to the later message.
    - ``reply_to``: the turn quoted at the outermost resolved level, or else the previous turn.
    - ``position`` and ``depth``: depth-first order, with each message after its parent.

    Quotes are removed whether or not they are resolved. Null text stays null, and text is never
    truncated. Identical rows are deduplicated. Messages are ordered by turn, nulls first, then by
    content hash. Rows with a null ``conv_id`` form one conversation. Other columns are ignored, and
    empty input produces empty output.

    A conversation of up to ``short_conversation`` rows is processed in a single task. This
    threshold only affects the query plan, not the result.
    """
    # Wrap the id in a struct to make the join key null-safe.
    conversation_key = struct("conv_id").alias("conversation")
    messages = messages.select(conversation_key, "conv_id", "turn", "role", "text")
    sizes = messages.groupBy("conv_id").count()
    long_conversations = checkpoint(
        sizes.where(col("count") > short_conversation).select(conversation_key)
    )
    if long_conversations.isEmpty():
        return _link_short_conversations(_parse_messages(messages), min_characters)
    short_df, long_df = (
        _parse_messages(
            join_parent(
                messages,
                long_conversations,
                "conversation",
                how,
                spread_by=F.hash("turn", "text"),
            )
        )
        for how in ("anti", "semi")
    )
    return _link_short_conversations(short_df, min_characters).union(
        _link_long_conversations(long_df, min_characters)
    )


def build_chat_transcripts(linked: DataFrame, max_messages: int = 256) -> DataFrame:
    """Aggregate messages in reply order, splitting long conversations into numbered ``part``s."""
    message = struct(
        "position", struct("role", col("text").alias("content")).alias("said")
    )
    return linked.groupBy(
        "conv_id", floor(col("position") / max_messages).alias("part")
    ).agg(sort_array(collect_list(message))["said"].alias("messages"))


def _link_short_conversations(parsed: DataFrame, min_characters: int) -> DataFrame:
    message_groups = OrderedGroups(parsed, *_MESSAGE_WINDOW_KEYS, cuts=None)
    deduplicated = message_groups.scan(twin=previous_non_null("digest")).where(
        "twin IS DISTINCT FROM digest"
    )
    units = _explode_units(deduplicated, "role", "text")
    resolved = _resolve_quote_origins(
        OrderedGroups(units, *_UNIT_WINDOW_KEYS, cuts=None)
    )
    return order_short_replies(
        _select_parents(resolved, min_characters), "conv_id"
    ).select(*_OUTPUT_COLUMNS)


def _link_long_conversations(parsed: DataFrame, min_characters: int) -> DataFrame:
    """Link long conversations, joining the text back last to avoid shuffling it at every step."""
    deduplicated = checkpoint(parsed.dropDuplicates(["digest"]))
    units = checkpoint(
        _explode_units(OrderedGroups.of(deduplicated, *_MESSAGE_WINDOW_KEYS), "digest")
    )
    resolved = _resolve_quote_origins(
        OrderedGroups.of(units, *_UNIT_WINDOW_KEYS)
    ).repartition("conv_id", "number")
    linked = checkpoint(_select_parents(resolved, min_characters))
    discard(units)
    ordered = order_replies(linked.withColumn("conversation", struct("conv_id")))
    return ordered.join(deduplicated.select("digest", "role", "text"), "digest").select(
        *_OUTPUT_COLUMNS
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Compute each message's ``digest``, unquoted ``text``, and ``units`` at every quote level."""
    digest = md5(to_json(struct("conv_id", "turn", "role", "text")))
    units = concat(_extract_units(col("text"), lit(0)), "quoted")
    return (
        messages.withColumns(
            {"digest": digest, "text": regexp_replace("text", r"\r\n?", "\n")}
        )
        .withColumns({"text": _strip_quotes(), "quoted": _extract_quoted_units()})
        .withColumn("units", coalesce(units, array()))
        .select("conv_id", "turn", "digest", "role", "text", "units")
    )


def _strip_quotes() -> Column:
    text = col("text")
    unquoted = regexp_replace(regexp_replace(text, _ATTRIBUTION, ""), _QUOTED_LINE, "")
    return when(contains(text, lit(">")), btrim(unquoted, lit("\n"))).otherwise(text)


def _extract_units(text: Column, level: Column) -> Column:
    """Return ``level``, ``hash`` and ``weight`` for each distinct normalized sentence and line.

    Sentences are robust to line wrapping by email clients, while lines cover lists and code.
    """

    def split_sentences_and_lines(normalized: Column) -> Column:
        sentences = replace(replace(normalized, lit("\n\n"), lit(".")), lit("\n"))
        return concat(
            split(sentences, r"\."), split(replace(normalized, lit(".")), "\n")
        )

    period_delimited = regexp_replace(
        lower(replace(text, lit(" "))), _OTHER_SENTENCE_ENDS, "."
    )
    # Wrap the normalized text in an array so it is evaluated once despite being used twice.
    normalized_array = array(regexp_replace(period_delimited, _IGNORED_CHARACTERS, ""))
    units = flatten(transform(normalized_array, split_sentences_and_lines))
    return transform(
        array_remove(array_distinct(units), ""),
        lambda unit: struct(
            level.alias("level"),
            xxhash64(unit).alias("hash"),
            length(unit).alias("weight"),
        ),
    )


def _extract_quoted_units() -> Column:
    def parse_passage(passage: Column) -> Column:
        level = regexp_count(regexp_extract(passage, _QUOTE_PREFIX, 0), lit(">"))
        text = regexp_replace(passage, _QUOTE_PREFIX, "")
        return struct(level.alias("level"), text.alias("text"))

    passages = transform(
        regexp_extract_all("text", lit(_QUOTED_PASSAGE), 0), parse_passage
    )
    return flatten(
        transform(passages, lambda passage: _extract_units(passage.text, passage.level))
    )


def _explode_units(messages: OrderedGroups, *passthrough_cols: str) -> DataFrame:
    """Number the messages and explode them to one row per unit.

    The first row also holds the ``message`` struct, and is emitted even if there are no units.
    """
    numbered = messages.scan(
        number=count_before(), earlier=previous_non_null(struct("turn"))
    ).rows
    entries = arrays_zip("units", array(struct("turn", "earlier", *passthrough_cols)))
    return numbered.select(
        "conv_id", "number", "turn", inline(entries).alias("unit", "message")
    ).selectExpr(
        "conv_id", "number", "turn", "message", "unit.*", "unit.level = 0 AS is_own"
    )


def _resolve_quote_origins(unit_groups: OrderedGroups) -> DataFrame:
    """Add each quoted unit's ``origin``: the latest earlier message that contains it unquoted.

    Quotes are matched to originals with an as-of join on conversation and hash, so each quote gets
    at most one match even if many messages contain or quote the same sentence.
    """
    source_message = when(col("is_own"), struct("number", "turn"))
    return (
        unit_groups.scan(writer=previous_non_null(source_message))
        .rows.withColumn("origin", when(~col("is_own"), col("writer")))
        .where("origin IS NOT NULL OR message IS NOT NULL")
    )


def _select_parents(resolved: DataFrame, min_characters: int) -> DataFrame:
    """Aggregate units back to one row per message, with ``quotes``, ``parent`` and ``reply_to``."""
    message = first("message", ignorenulls=True).alias("message")
    is_eligible = isnotnull("origin") & (col("votes") >= min_characters)
    best_origin = F.max(when(is_eligible, struct("votes", "origin")))["origin"]
    quote = when(isnotnull("origin"), struct("level", "origin.number", "origin.turn"))
    return (
        resolved.groupBy("conv_id", "number", "level", "origin")
        .agg(message, F.sum("weight").alias("votes"))
        .groupBy("conv_id", "number", "level")
        .agg(message, best_origin.alias("origin"))
        .groupBy("conv_id", "number")
        .agg(message, sort_array(collect_list(quote)).alias("found"))
        .selectExpr(
            "conv_id",
            "number",
            "message.*",
            "coalesce(get(found, 0).number, nullif(number - 1, -1)) AS parent",
            "if(size(found) = 0, message.earlier.turn, get(found, 0).turn) AS reply_to",
            "transform(found, quote -> struct(quote.level, quote.turn)) AS quotes",
        )
    )
