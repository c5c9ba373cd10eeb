"""Name clean-up and the screens that reject titles, teams, institutions and
bare initials before any candidate search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namelink.functions.names import format_name, search_string, strip_punct
from namelink.operators.extract import TITLES

# Whole first names that mark a team of collectors.
TEAM_SEPARATORS = (" and ", "&")
# Words that mark an institution rather than a person.
INSTITUTION_WORDS = ("university", "institute", "college", "research")

NAME_PARTS = ("first_name", "middle_name", "last_name")
FAILURE_POINTS = ("title", "team", "institution", "short_name", "missing_name")


def _map_parts(df: DataFrame, fn, parts=NAME_PARTS) -> DataFrame:
    return df.withColumns({p: fn(F.col(p)) for p in parts})


def strip_names(agents: DataFrame, unicode: bool = False) -> DataFrame:
    """Delete punctuation from the three name columns (ASCII or Unicode rule)."""
    return _map_parts(agents, lambda c: strip_punct(c, unicode))


def format_names(agents: DataFrame) -> DataFrame:
    return _map_parts(agents, format_name)


def spell_ampersand(agents: DataFrame) -> DataFrame:
    """Replace every '&' in first names with the letters 'and'."""
    return agents.withColumn("first_name", F.replace(F.col("first_name"), F.lit("&"), F.lit("and")))


def with_search_string(agents: DataFrame) -> DataFrame:
    return agents.withColumn(
        "searched_name", search_string(F.col("first_name"), F.col("middle_name"), F.col("last_name"))
    )


# --- screen predicates ----------------------------------------------------


def is_title(first: Column, titles=TITLES) -> Column:
    return F.coalesce(F.lower(first).isin(list(titles)), F.lit(False))


def is_team(first: Column) -> Column:
    return F.coalesce(F.lower(first).isin(list(TEAM_SEPARATORS)), F.lit(False))


def is_team_token(raw_first: Column) -> Column:
    """The raw first name names several people: an '&', or the word 'and'."""
    hit = F.contains(raw_first, F.lit("&")) | raw_first.rlike(r"(?i)(^|\s)and(\s|$)")
    return F.coalesce(hit, F.lit(False))


def is_institution(first: Column) -> Column:
    return F.coalesce(F.lower(first).isin(list(INSTITUTION_WORDS)), F.lit(False))


def _words(c: Column) -> Column:
    return F.coalesce(F.filter(F.split(F.lower(c), r"\s+"), lambda t: t != ""), F.array().cast("array<string>"))


def is_institution_token(first: Column, middle: Column, last: Column) -> Column:
    words = F.concat(_words(first), _words(middle), _words(last))
    return F.arrays_overlap(words, F.array(*[F.lit(w) for w in INSTITUTION_WORDS]))


def is_short(first: Column, last: Column) -> Column:
    return F.coalesce(F.length(first) == 1, F.lit(False)) | F.coalesce(F.length(last) == 1, F.lit(False))


def is_missing(first: Column, last: Column) -> Column:
    return first.isNull() | last.isNull()


def mark(df: DataFrame, predicate: Column, outcome: str) -> DataFrame:
    """Add ``outcome``: the rule's name where ``predicate`` holds, else 'kept'."""
    return df.withColumn("outcome", F.when(predicate, F.lit(outcome)).otherwise(F.lit("kept")))


def screen_cascade(
    stripped: DataFrame,
    raw_first: str | None = None,
    team_mode: str = "whole",
    institution_mode: str = "whole",
    titles=TITLES,
) -> DataFrame:
    """Give each agent the first screen that rejects it, else NULL (kept).

    Order: title, team, institution, short name, missing name.  In ``token``
    mode the team screen reads the raw first name in column ``raw_first`` and
    the institution screen looks at every name word.  One row out per row in,
    and no row depends on any other, so the result is partition-independent.
    """
    first, middle, last = F.col("first_name"), F.col("middle_name"), F.col("last_name")
    if team_mode == "token":
        team = is_team_token(F.col(raw_first or "raw_first_name"))
    else:
        team = is_team(first)
    if institution_mode == "token":
        institution = is_institution_token(first, middle, last)
    else:
        institution = is_institution(first)
    fp = (
        F.when(is_title(first, titles), F.lit("title"))
        .when(team, F.lit("team"))
        .when(institution, F.lit("institution"))
        .when(is_short(first, last), F.lit("short_name"))
        .when(is_missing(first, last), F.lit("missing_name"))
    )
    out = stripped.withColumn("failure_point", fp.cast("string"))
    if raw_first and raw_first in out.columns:
        out = out.drop(raw_first)
    return out


def kept(screened: DataFrame) -> DataFrame:
    return screened.where(F.col("failure_point").isNull()).drop("failure_point")


def rejected(screened: DataFrame) -> DataFrame:
    return screened.where(F.col("failure_point").isNotNull())
