"""Chat transcripts as training windows of a bounded number of tokens.

Running sums of the turns' tokens cut every conversation at turn boundaries.
Each window opens with the conversation's system turn and a few turns of
history, and only assistant turns that no earlier window has are trained on.

Template of a turn: ``<|im_start|>ROLE<|im_sep|>TEXT<|im_end|>`` and a line feed.
A ``<|`` inside a role or text gets a backslash in between, reversibly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from cirrus.llm.tables import let, total

START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
# The three marks of a turn and its line feed.
TURN_COST = 4
BLOCK = 256
# Letters of which any two are one token, unless an accent follows that may join the letter before it.
PAIRED = r"(?!fk|oa|.\p{M})[a-ik-pr-u]"
# Characters whose lower case or composed form (NFC) has up to eight bytes more.
GROWING = (
    r"[\u0130\u023A\u023E\u0344\u0958-\u095F\u09DC\u09DD\u09DF\u0A33\u0A36\u0A59-\u0A5B\u0A5E\u0B5C\u0B5D"
    r"\u0F43\u0F4D\u0F52\u0F57\u0F5C\u0F69\u0F73\u0F75\u0F76\u0F78\u0F81\u0F93\u0F9D"
    r"\u0FA2\u0FA7\u0FAC\u0FB9\u2ADC\uFA6C\uFACF-\uFAD1\uFAD5-\uFAD7\uFB1D\uFB1F\uFB2A-\uFB36\uFB38-\uFB3C"
    r"\uFB3E\uFB40\uFB41\uFB43\uFB44\uFB46-\uFB4E\x{1D15E}-\x{1D164}\x{1D1BB}-\x{1D1C0}]"
)


def escape(text: Column) -> Column:
    """``text`` without control strings: one more backslash between every ``<`` and ``|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def most_tokens(text: Column) -> Column:
    """At least as many tokens as ``word_bpe_49k`` makes of ``text``, and at most one per UTF-8 byte of its normal form.

    Two neighbours of ``PAIRED`` never stay apart, so up to three such letters make two tokens.
    Every other byte counts as a token, except for white space.
    """
    bytes_left = F.octet_length(F.regexp_replace(text, rf"(?i)\s+|({PAIRED}){PAIRED}((?:{PAIRED})?)", "$1$2"))
    return bytes_left + 8 * F.regexp_count(text, F.lit(GROWING))


def _numbered(turns: DataFrame) -> DataFrame:
    """Turns with their place ``no`` and first token ``at`` in the conversation, and its system turn.

    Sums are taken within blocks of turn numbers and then over the blocks, so
    that one huge conversation is spread over many tasks.
    """
    block = F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-(2**53)))
    turns = turns.withColumn("block", block)
    order = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    inside = turns.withColumn("no", F.row_number().over(order) - 1).withColumn(
        "at", F.coalesce(F.sum("tokens").over(before), F.lit(0))
    )
    blocks = turns.groupBy(F.col("conv_id").alias("c"), F.col("block").alias("b")).agg(
        F.count("*").alias("n"), F.sum("tokens").alias("t"), F.min(F.struct("turn", "role", "text", "tokens")).alias("lead")
    )
    earlier = Window.partitionBy("c").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("c").orderBy("b").rowsBetween(Window.unboundedPreceding, 0)
    first = F.first("lead").over(upto)
    blocks = blocks.select(
        "c", "b",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n"),
        F.coalesce(F.sum("t").over(earlier), F.lit(0)).alias("t"),
        F.when(first["role"] == "system", first).alias("system"),
    )
    joined = inside.join(blocks, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("block") == F.col("b")))
    return joined.select(
        "conv_id", "role", "text", "tokens", "system", (F.col("no") + F.col("n")).alias("no"), (F.col("at") + F.col("t")).alias("at")
    )


def chat_windows(
    conversations: DataFrame,
    budget: int = 2048,
    history_turns: int = 2,
    history_tokens: int = 512,
    tokens=most_tokens,
) -> DataFrame:
    """One row per window: ``conv_id``, ``window_no``, ``formatted``, ``n_repeated``, ``n_tokens`` and ``loss``.

    ``n_repeated`` is how many leading turns of the window are repeated ones.
    ``tokens`` counts the tokens of a role or text; the default never counts too few.
    ``loss`` lists the code-point ranges of the texts to train on. A null role
    or text is an empty one, turns with a null number come first, and equal rows
    are turns of their own. A window is over budget only if it consists of a
    single turn too long to fit beside the system turn, or if the system turn
    takes over half the budget.
    """
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    count = tokens(escape(F.col("role"))) + tokens(escape(F.col("text"))) + TURN_COST
    turns = _numbered(turns.withColumn("tokens", count.cast("long")))
    room = F.lit(budget - history_tokens) - F.coalesce("system.tokens", F.lit(0))
    room = F.greatest(room, F.lit(max(1, budget // 2 - history_tokens)))
    # The first window has no history and holds its system turn already, so it takes the whole budget.
    saved = F.lit(budget) - room
    span = F.floor(F.greatest(F.col("at") - saved, F.lit(0)) / room)
    crosses = F.floor(F.greatest(F.col("at") + F.col("tokens") - 1 - saved, F.lit(0)) / room) > span
    turns = turns.withColumn("span", 2 * span + crosses.cast("long"))

    # A turn is history for a span that starts within the next few turns. Blocks end
    # with copies of the first turns of the next block, so that each sees its successors.
    block = F.floor(F.col("no") / BLOCK)
    ahead = F.when((F.col("no") % BLOCK < history_turns) & (block > 0), F.array(block, block - 1)).otherwise(F.array(block))
    turns = turns.withColumn("part", F.explode(ahead)).withColumn("copy", F.col("part") < block)
    turns = turns.withColumn("text", F.when(~F.col("copy"), F.col("text")))
    order = Window.partitionBy("conv_id", "part").orderBy("no")
    # A turn too long for a span is alone in its window, with only the history that still fits.
    own = F.when(F.col("span") % 2 == 1, F.col("tokens") + F.coalesce("system.tokens", F.lit(0))).otherwise(0)
    place = F.struct("span", "at", (budget - own).alias("free"))
    later = [place] + [F.lead(place, i).over(order) for i in range(1, history_turns + 1)]
    turns = turns.withColumn("later", F.array(*later)).filter(~F.col("copy"))
    opens = [
        F.when(
            (F.col("later")[i]["span"] != F.col("later")[i - 1]["span"])
            & (F.col("later")[i]["at"] - F.col("at") <= F.least(F.lit(history_tokens), F.col("later")[i]["free"]))
            & ~((F.col("no") == 0) & F.col("system").isNotNull()),
            F.col("later")[i]["span"],
        )
        for i in range(1, history_turns + 1)
    ]
    turns = turns.withColumn("window", F.explode(F.array_compact(F.array(F.col("span"), *opens))))
    windows = turns.groupBy("conv_id", F.col("window").alias("window_no")).agg(
        F.sort_array(
            F.collect_list(F.struct("no", (F.col("window") != F.col("span")).alias("repeated"), "role", "text", "tokens"))
        ).alias("turns"),
        F.first("system").alias("system"),
    )
    system = F.struct(
        F.lit(0).cast("long").alias("no"), F.lit(True).alias("repeated"), F.col("system.role").alias("role"),
        F.col("system.text").alias("text"), F.col("system.tokens").alias("tokens"),
    )
    lacks_system = F.col("system").isNotNull() & (F.col("turns")[0]["no"] > 0)
    windows = windows.withColumn("turns", F.when(lacks_system, F.concat(F.array(system), F.col("turns"))).otherwise(F.col("turns")))

    def head(t: Column) -> Column:
        return F.concat(F.lit(START), escape(t["role"]), F.lit(SEP))

    def rendered(turns: Column) -> Column:
        return F.transform(
            turns,
            lambda t: F.struct(
                F.concat(head(t), escape(t["text"]), F.lit(END)).alias("all"),
                F.length(head(t)).cast("long").alias("head"),
                ((t["role"] == "assistant") & ~t["repeated"]).alias("trained"),
            ),
        )

    def ranges(parts: Column) -> Column:
        sizes = F.transform(parts, lambda p: F.length(p["all"]).cast("long"))

        def located(size: Column) -> Column:
            def place(p: Column, i: Column) -> Column:
                before = total(F.slice(size, F.lit(1), i))
                return F.when(
                    p["trained"],
                    F.struct((before + p["head"]).alias("start"), (before + F.get(size, i) - len(END)).alias("end")),
                )

            return F.array_compact(F.transform(parts, place))

        return F.struct(F.array_join(parts["all"], "").alias("formatted"), let(sizes, located).alias("loss"))

    return windows.select(
        "conv_id",
        "window_no",
        let(rendered(F.col("turns")), ranges).alias("w"),
        F.size(F.filter("turns", lambda t: t["repeated"])).alias("n_repeated"),
        total(F.col("turns.tokens")).alias("n_tokens"),
    ).select("conv_id", "window_no", "w.formatted", "n_repeated", "n_tokens", "w.loss")


def read_turns(formatted: Column, n_repeated: Column) -> Column:
    """The window's own turns as ``array<struct<role,text>>``, read back from its text."""
    parts = F.split(formatted, r"<\|im_end\|>\n", -1)
    own = F.slice(parts, n_repeated + 1, F.size(parts) - 1 - n_repeated)

    def turn(part: Column) -> Column:
        body = F.substring(part, len(START) + 1, 2**31 - 1)
        at = F.instr(body, F.lit(SEP))
        return F.struct(
            unescape(body.substr(F.lit(1), at - 1)).alias("role"),
            unescape(body.substr(at + len(SEP), F.length(body))).alias("text"),
        )

    return F.transform(own, turn)


def loss_texts(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, unescaped, in order."""
    return F.transform(loss, lambda r: unescape(formatted.substr((r["start"] + 1).cast("int"), (r["end"] - r["start"]).cast("int"))))


def conversation_digests(conversations: DataFrame, **options) -> DataFrame:
    """Per conversation, what its windows hold: turns and trained text, read back and hashed."""
    windows = chat_windows(conversations, **options)
    turns = read_turns(F.col("formatted"), F.col("n_repeated"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = windows.withColumn("turns", turns).select(
        "conv_id",
        F.size("turns").alias("n_turns"),
        F.length("formatted").alias("chars"),
        F.struct("window_no", said.alias("said"), F.array_join(loss_texts(F.col("formatted"), F.col("loss")), "").alias("loss")).alias("w"),
    )
    whole = read.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"), F.sum("chars").alias("formatted_chars"), F.count("*").alias("n_windows"),
        F.sort_array(F.collect_list("w")).alias("w"),
    )
    loss = F.array_join("w.loss", "")
    return whole.select(
        "conv_id", "n_turns",
        F.sha2(F.array_join("w.said", ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars", "n_windows",
    )
