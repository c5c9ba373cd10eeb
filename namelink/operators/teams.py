"""Split agents that name several people into single people."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namelink.functions.names import strip_punct, strip_whitespace
from namelink.operators.screening import is_team_token

SEPARATOR = r"&|(?<!\S)(?i:and)(?!\S)"  # what the word-level team screen looks for
SEVERAL_WORDS = r"(?s)^(.*\S)\s+(\S+)$"


def members(extracted: DataFrame) -> DataFrame:
    """The people of each team, in the columns of an agent and with their ``position``.

    The last person named has the agent's middle and last name.  One named before by a
    single word is of the same family; several words are a full name.  "Ann Oster & Bo"
    with the last name "Marden" gives "Ann Oster" and "Bo Marden".
    """
    parts = F.transform(F.split("first_name", SEPARATOR), lambda x: strip_whitespace(strip_punct(x)))
    parts = F.filter(parts, lambda x: x != "")
    middle, last = strip_punct(F.col("middle_name")), strip_punct(F.col("last_name"))
    rows = extracted.where(is_team_token(F.col("first_name"))).select(
        "agent_id", "title", middle.alias("middle"), last.alias("last"), F.size(parts).alias("n"), F.posexplode(parts).alias("position", "part")
    )
    final, full = F.col("position") == F.col("n") - 1, F.col("part").rlike(SEVERAL_WORDS)
    return rows.select(
        "agent_id", "position",
        F.when(~final & full, F.regexp_extract("part", SEVERAL_WORDS, 1)).otherwise(F.col("part")).alias("first_name"),
        F.when(final, F.col("middle")).alias("middle_name"),
        F.when(~final & full, F.regexp_extract("part", SEVERAL_WORDS, 2)).otherwise(F.col("last")).alias("last_name"),
        "title",
    )
