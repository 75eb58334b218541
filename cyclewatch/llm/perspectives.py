"""Chat formatting: one dialogue, told from the side of each of its speakers.

For every participant the dialogue is rendered with that speaker as the
assistant and all others as named users, and with masks for what the assistant
says. A rendering is the rows of one conversation and perspective in the order of
their turns. It stays in rows, so that no conversation is too long for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
SYSTEM = "system"
NAMELESS = "unknown"
#: What a name can't hold in a heading is written as a percent sign and its code.
ESCAPED = "%\t\n\x0b\f\r <>|"


def rotate_perspectives(turns: DataFrame, speaker: str = "role") -> DataFrame:
    """Render every turn once for each participant of its conversation.

    ``turns`` has conv_id, turn, text and the speaker's name in column ``speaker``.
    The speaker ``system`` stays the system and is nobody's perspective; a
    conversation in which nobody else speaks has no rendering. Names are compared as
    they are, and written with white space and signs as codes, so that different
    speakers stay apart. A null or empty name is ``unknown``, and somebody of that
    name is written with a code too. A null text is empty. Rows with a null conv_id
    form one conversation. Repeated turns are rendered as often as they occur.

    Returns conv_id, perspective, turn, role, name (of other speakers), rendered,
    and mask_start and mask_end, the code points of ``rendered`` to learn from: the
    assistant's text and its closing sign. They are equal for all others. A sign
    written in a text itself gets a backslash, one more than it has, and so can't
    end a turn. Other columns are ignored.
    """
    name = F.coalesce(F.col(speaker).cast("string"), F.lit(""))
    for sign in ESCAPED:
        name = F.replace(name, F.lit(sign), F.lit(f"%{ord(sign):02X}"))
    name = F.when(name == "", NAMELESS).when(name == NAMELESS, f"%{ord(NAMELESS[0]):02X}{NAMELESS[1:]}").otherwise(name)
    spoken = turns.select("conv_id", "turn", name.alias("speaker"),
                          F.regexp_replace(F.coalesce("text", F.lit("")), r"<(\\*)\|", r"<\\$1|").alias("said"))
    people = (spoken.where(F.col("speaker") != SYSTEM).select(F.col("conv_id").alias("of"), F.col("speaker").alias("perspective")).distinct())
    own, system = F.col("speaker") == F.col("perspective"), F.col("speaker") == SYSTEM
    head = F.concat(F.lit(OPEN), "role", F.when(F.col("role") == "user", F.concat(F.lit(" name="), "speaker")).otherwise(""), F.lit("\n"))
    end = F.length("rendered") - 1
    return (spoken.join(people, F.col("conv_id").eqNullSafe(F.col("of")))
            .withColumn("role", F.when(system, SYSTEM).when(own, "assistant").otherwise("user"))
            .withColumn("head", head).withColumn("rendered", F.concat("head", "said", F.lit(CLOSE + "\n")))
            .select("conv_id", "perspective", "turn", "role", F.when(F.col("role") == "user", F.col("speaker")).alias("name"), "rendered",
                    F.when(own, F.length("head")).otherwise(end).alias("mask_start"), end.alias("mask_end")))
