"""Conversations as training windows of bounded length, with a loss mask.

A window is ``<s>`` and then, per turn, ``[INST]role[/INST]text</s>``. It is kept as segments, each marked
as under the loss or not; its text is the segments joined. Each assistant text is a target
in exactly one window; where a later window repeats it as history, it is masked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Control strings: <s> </s> [INST] [/INST], and whatever starts with <|.
_CONTROL = r"([<\[])(/?(?:s>|INST\])|\|)"
_ESCAPED = r"([<\[])\\(/?(?:s>|INST\])|\|)"
_TURN = r"(?s)\[INST\](.*?)\[/INST\](.*?)</s>"


def escaped(text: Column) -> Column:
    """``text`` without control strings: a backslash stands after their first character, others are doubled."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), _CONTROL, r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.replace(F.regexp_replace(text, _ESCAPED, "$1$2"), F.lit("\\\\"), F.lit("\\"))


def tokens(text: Column) -> Column:
    """An estimate of a text's tokens: one for four bytes, and four for the marks."""
    return F.floor(F.octet_length(text) / 4).cast("long") + 4


def _segments(turns: Column) -> Column:
    """``<s>`` and three segments for each turn: head, text, end."""

    def of(turn: Column) -> Column:
        plain = lambda text: F.struct(text.alias("text"), F.lit(False).alias("loss"))
        head = F.concat(F.lit("[INST]"), escaped(turn["role"]), F.lit("[/INST]"))
        text = F.struct(escaped(turn["text"]).alias("text"), turn["loss"].alias("loss"))
        return F.array(plain(head), text, plain(F.lit("</s>")))

    start = F.array(F.struct(F.lit("<s>").alias("text"), F.lit(False).alias("loss")))
    return F.concat(start, F.flatten(F.transform(turns, of)))


def windows(turns: DataFrame, budget: int = 1024, history: int = 256) -> DataFrame:
    """``conv_id``, ``window`` (from 0), ``n_repeated`` and ``segments`` of each training window.

    Running sums of tokens cut a conversation at turns. A later window first repeats the conversation's first system turn and
    turns of the window before it that fit in ``history`` tokens; ``n_repeated`` counts these, and none is under the loss. All turns
    of a window together keep to ``budget``; only where one new turn is too long for it beside the system turn, the window
    passes it, and then holds no history. Turns are ordered by ``turn``, null first, then by role and text; repeated turns stay. A
    null role or text is taken as empty, and rows with a null ``conv_id`` as one conversation. Other columns are ignored.
    """
    if not 0 <= history <= budget // 2:
        raise ValueError("history may take half the budget at most")
    rows = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    rows = rows.withColumn("size", tokens(F.concat("role", "text")))
    talk = Window.partitionBy("conv_id")
    rows = rows.withColumn("place", F.row_number().over(talk.orderBy("turn", "role", "text")))
    so_far = talk.orderBy("place")
    rows = rows.withColumn("end", F.sum("size").over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
    rows = rows.withColumn("system", F.min(F.when(F.col("role") == "system", F.struct("place", "role", "text", "size"))).over(talk))

    # A turn of over half the room stands alone. The others start within stretches that are shorter than the room by the longest of them.
    beside = F.lit(budget - 1) - F.coalesce("system.size", F.lit(0))
    rows = rows.withColumn("beside", beside).withColumn("room", F.greatest(F.col("beside") - history, F.lit(1)))
    rows = rows.withColumn("long", 2 * F.col("size") > F.col("room"))
    step = F.col("room") - F.coalesce(F.max(F.when(~F.col("long"), F.col("size"))).over(talk), F.lit(0))
    rows = rows.withColumn("stretch", F.floor((F.col("end") - F.col("size")) / step))
    before = lambda c: F.lag(c).over(so_far)
    cut = F.coalesce(F.col("long") | before("long") | (F.col("stretch") != before("stretch")), F.lit(True))
    rows = rows.withColumn("cut", cut.cast("long"))
    rows = rows.withColumn("window", F.sum("cut").over(so_far.rowsBetween(Window.unboundedPreceding, 0)) - 1)
    after = talk.orderBy("window").rangeBetween(1, 1)
    rows = rows.withColumn("next_start", F.min(F.col("end") - F.col("size")).over(after)).withColumn("next_end", F.max("end").over(after))

    own = F.struct("window", (F.col("role") == "assistant").alias("loss"), F.lit(False).alias("again"))
    repeat = F.struct((F.col("window") + 1).alias("window"), F.lit(False).alias("loss"), F.lit(True).alias("again"))
    since = F.col("end") - F.col("size")
    fits = (F.col("next_start") - since <= history) & (F.col("next_end") - since <= F.col("beside"))
    uses = F.explode(F.when(fits, F.array(own, repeat)).otherwise(F.array(own)))
    used = rows.select("conv_id", "place", "role", "text", "system", uses.alias("use"))
    grouped = used.groupBy("conv_id", F.col("use.window").alias("window")).agg(
        F.sort_array(F.collect_list(F.struct("place", "role", "text", "use.loss", "use.again"))).alias("turns"),
        F.min("system").alias("system"),
    )
    first = F.struct("system.place", "system.role", "system.text", F.lit(False).alias("loss"), F.lit(True).alias("again"))
    missing = F.col("system").isNotNull() & (F.col("system.place") < F.col("turns")[0]["place"]) & (F.col("window") > 0)
    whole = grouped.withColumn("turns", F.when(missing, F.concat(F.array(first), "turns")).otherwise(F.col("turns")))
    repeated = F.size(F.filter("turns", lambda t: t["again"])).alias("n_repeated")
    return whole.select("conv_id", "window", repeated, _segments(F.col("turns")).alias("segments"))


def read_back(found: DataFrame) -> DataFrame:
    """Per conversation what its windows hold: turns and targets counted and digested, and the length of all windows."""
    text = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    targets = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
    roles, texts = (F.regexp_extract_all("formatted", F.lit(_TURN), F.lit(k)) for k in (1, 2))
    joined = F.zip_with(roles, texts, lambda r, t: F.concat(unescaped(r), F.lit("\n"), unescaped(t), F.lit("\n")))
    read = found.select("conv_id", "window", "n_repeated", text.alias("formatted"), targets.alias("targets"))
    read = read.withColumn("turns", F.slice(joined, F.col("n_repeated") + 1, F.greatest(F.size(joined), F.lit(1))))
    parts = F.sort_array(F.collect_list(F.struct("window", F.array_join("turns", "").alias("turns"), "targets")))
    talks = read.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"), parts.alias("parts"), F.sum(F.char_length("formatted")).alias("formatted_chars")
    )
    whole = lambda name: F.array_join(F.transform("parts", lambda p: p[name]), "")
    return talks.select(
        "conv_id",
        "n_turns",
        F.sha2(whole("turns").cast("binary"), 256).alias("turns_sha256"),
        F.char_length(whole("targets")).cast("long").alias("loss_chars"),
        F.sha2(whole("targets").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
