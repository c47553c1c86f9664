"""Dialogues as chat training texts, once from every participant's point of view.

In each rendering one speaker is the assistant and all others are users with their names; only what the assistant
says is to be learnt, and its character spans are returned as the mask.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import load_table

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def rotate_perspectives(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role",
                        text_col: str = "text", instructions: tuple[str, ...] = ("system",), part_turns: int = 512) -> DataFrame:
    """Render every dialogue for every speaker: ``conv_id, assistant, part, text, learn, n_turns``.

    ``learn`` lists the spans ``start, length`` (code points) of what the assistant says in ``text``. Speakers named in ``instructions`` are no
    participants: what they say keeps its role for everyone. A dialogue whose turn numbers pass ``part_turns`` continues in further parts, so no
    text grows without bound; each of them begins with the instructions of the first. Marks of the format inside a turn are broken up by a space.

    A repeated row counts once; turns with equal numbers are ordered by speaker and text. Speakers are told apart by their names without
    surrounding spaces; white space and ``<>|%`` in a name are written as in web addresses. One without a name is the participant ``%unknown``. A null text is empty. Turns without a number come after the others, in parts of their own; one without a dialogue is a dialogue of its own. A dialogue of instructions only,
    like an empty table, gives no row.
    """
    name = F.trim(F.coalesce(F.col(speaker_col).cast("string"), F.lit("")))
    for sign in "% \t\n\r<>|":
        name = F.replace(name, F.lit(sign), F.lit(f"%{ord(sign):02X}"))
    own = F.xxhash64(turn_col, speaker_col, text_col)
    rows = turns.select(
        F.col(id_col).alias("conv_id"), F.when(F.col(id_col).isNull(), own).otherwise(0).alias("alone"), F.col(turn_col).cast("long").alias("turn"),
        F.when(name == "", "%unknown").otherwise(name).alias("speaker"),
        F.replace(F.coalesce(F.col(text_col).cast("string"), F.lit("")), F.lit("<|"), F.lit("< |")).alias("said"),
        F.coalesce(F.floor(F.col(turn_col) / part_turns), F.lit(1 << 40) + F.pmod(own, F.lit(1024))).alias("part"))
    key = F.struct("conv_id", "alone")
    rows = rows.withColumn("dialogue", F.to_json(key)).drop("alone")
    later = rows.where((F.col("part") > 0) & (F.col("part") < 1 << 40)).select("dialogue", "part").distinct()
    first = rows.where((F.col("part") == 0) & F.col("speaker").isin(*instructions))
    people = rows.where(~F.col("speaker").isin(*instructions)).select("dialogue", F.col("speaker").alias("assistant")).distinct()
    rows = rows.unionByName(first.drop("part").join(later, "dialogue")).distinct()
    whole = (rows.join(people, "dialogue").groupBy("dialogue", "conv_id", "part", "assistant")
             .agg(F.sort_array(F.collect_list(F.struct("turn", "speaker", "said"))).alias("turns")))

    def head(turn):
        role = (F.when(turn.speaker == F.col("assistant"), "assistant")
                .when(turn.speaker.isin(*instructions), turn.speaker).otherwise(F.concat(F.lit("user name="), turn.speaker)))
        return F.concat(F.lit(OPEN), role, F.lit("\n"))

    pieces = F.transform("turns", lambda t: F.struct(head(t).alias("head"), t.said.alias("said"), (t.speaker == F.col("assistant")).alias("own")))
    ends = F.expr(f"""aggregate(pieces, named_struct('at', 0L, 'spans', cast(array() as array<struct<start:bigint,length:bigint>>)),
        (a, p) -> named_struct('at', a.at + length(p.head) + length(p.said) + {len(CLOSE)}L, 'spans',
            if(p.own, concat(a.spans, array(named_struct('start', a.at + length(p.head), 'length', cast(length(p.said) as bigint)))), a.spans)),
        a -> a.spans)""")
    return (whole.withColumn("pieces", pieces)
            .select("conv_id", "assistant", "part", F.array_join(F.transform("pieces", lambda p: F.concat(p.head, p.said, F.lit(CLOSE))), "").alias("text"),
                    ends.alias("learn"), F.size("pieces").alias("n_turns")))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as a chat text, once for each of its speakers."""
    return rotate_perspectives(load_table(spark, data_dir, "conversations"))
