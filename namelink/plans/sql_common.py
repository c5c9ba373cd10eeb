"""Shared common-table expressions for the DuckDB statements that state what
each job returns, over views named after the source tables.

They are written from the job descriptions, independently of the Spark code,
so that tests can compare the two.  Each job's statement is a top-level
constant beside the job (``*_SQL``); they are assembled with :func:`with_ctes`.
"""

from __future__ import annotations

# ASCII whitespace as Java's \s defines it (space, tab, LF, VT, FF, CR).
WS = r"[\t\n\x0B\f\r ]"

TITLE_LIST = (
    "'dr', 'father', 'reverend', 'capt', 'captain', 'prof', 'sir', 'mrs', 'lord', 'general', "
    "'consul', 'professor', 'sister', 'lt', 'lieutenant', 'lady', 'mme', 'mlle', 'miss', 'ms', "
    "'colonel', 'col'"
)
INSTITUTION_LIST = "'university', 'institute', 'college', 'research'"


def strip_ascii(x: str) -> str:
    return f"regexp_replace({x}, '[^A-Za-z0-9_\\t\\n\\x0B\\f\\r ]', '', 'g')"


def strip_unicode(x: str) -> str:
    return f"regexp_replace({x}, '[^\\pL\\pM\\pN_\\t\\n\\x0B\\f\\r ]', '', 'g')"


def strip_ws(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def fold(x: str) -> str:
    return strip_ws(f"lower({strip_ascii(x)})")


def tokens(x: str) -> str:
    return f"list_filter(regexp_split_to_array({fold(x)}, '{WS}+'), lambda t: t <> '')"


def lcs(a: str, b: str) -> str:
    """LCS length: one dynamic-programming row per character of ``a``; the new
    row is the running maximum of (diagonal + 1 on a match, else the cell above)."""
    return f"""list_reduce(
  string_split({a}, ''),
  lambda row, ch: list_transform(range(0, length({b}) + 1), lambda j:
      list_max(list_transform(range(0, j + 1), lambda k:
          CASE WHEN k = 0 THEN 0
               WHEN substr({b}, k::INTEGER, 1) = ch THEN row[k] + 1
               ELSE row[k + 1] END))),
  list_transform(range(0, length({b}) + 1), lambda j: 0)
)[length({b}) + 1]"""


def ratio(a: str, b: str, lcs_col: str) -> str:
    n = f"(length({a}) + length({b}))"
    return (
        f"CASE WHEN {a} IS NULL OR {b} IS NULL THEN 0 WHEN {n} = 0 THEN 100 "
        f"ELSE round_even(100 * (1 - ({n} - 2 * {lcs_col})::DOUBLE / {n}), 0)::INTEGER END"
    )


def extract_where(alias: str = "a") -> str:
    f = f"{alias}.first_name"
    l = f"{alias}.last_name"
    return (
        f"{f} IS NOT NULL AND trim({f}, ' ') <> '' "
        f"AND NOT regexp_matches({f}, '[0-9]') AND NOT regexp_matches({l}, '[0-9]') "
        f"AND translate(rtrim({f}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') NOT IN ({TITLE_LIST})"
    )


def _strip_select(strip) -> str:
    return (
        f"SELECT agent_id, {strip('first_name')} AS first_name, {strip('middle_name')} AS middle_name, "
        f"{strip('last_name')} AS last_name, title"
    )


CTES = {
    "conformed": "SELECT agent_id, first_name, middle_initial AS middle_name, last_name, title FROM agent",
    "extracted": (
        "SELECT DISTINCT a.agent_id, a.first_name, a.middle_name, a.last_name, a.title "
        "FROM conformed a LEFT JOIN collector c ON a.agent_id = c.agent_id WHERE " + extract_where()
    ),
    "stripped": _strip_select(strip_ascii) + " FROM extracted",
    "screened": (
        "SELECT *, CASE "
        f"WHEN lower(first_name) IN ({TITLE_LIST}) THEN 'title' "
        "WHEN lower(first_name) IN (' and ', '&') THEN 'team' "
        f"WHEN lower(first_name) IN ({INSTITUTION_LIST}) THEN 'institution' "
        "WHEN length(first_name) = 1 OR length(last_name) = 1 THEN 'short_name' "
        "WHEN first_name IS NULL OR last_name IS NULL THEN 'missing_name' "
        "END AS failure_point FROM stripped"
    ),
    "searched": (
        "SELECT *, " + strip_ws("concat_ws(' ', first_name, nullif(middle_name, ''), last_name)")
        + " AS searched_name FROM screened"
    ),
    "kept": "SELECT * EXCLUDE (failure_point) FROM searched WHERE failure_point IS NULL",
    "reg": (
        "SELECT * FROM registry_record QUALIFY row_number() OVER (PARTITION BY orcid_id "
        "ORDER BY last_modified DESC, given_names DESC NULLS LAST, family_names DESC NULLS LAST, "
        "credit_name DESC NULLS LAST, other_names DESC NULLS LAST, email DESC NULLS LAST) = 1"
    ),
    "variants_raw": (
        "SELECT orcid_id, 0 AS grp, 0 AS pos, 'full_name' AS field, concat_ws(' ', given_names, family_names) AS name FROM reg "
        "UNION ALL SELECT orcid_id, 1, 0, 'credit_names', credit_name FROM reg WHERE credit_name IS NOT NULL "
        "UNION ALL SELECT orcid_id, 2, i - 1, 'other_names_' || CAST(i - 1 AS VARCHAR), other_names[i] FROM "
        "(SELECT orcid_id, other_names, unnest(generate_series(1, len(other_names))) AS i FROM reg "
        "WHERE other_names IS NOT NULL AND len(other_names) > 0) "
        "WHERE other_names[i] IS NOT NULL AND other_names[i] <> ''"
    ),
    "variants": (
        "SELECT orcid_id, (row_number() OVER (PARTITION BY orcid_id ORDER BY grp, pos) - 1)::INTEGER AS ord, "
        "field, name FROM variants_raw"
    ),
    "agent_keys": (
        f"SELECT agent_id, searched_name, ({tokens('last_name')})[-1] AS block_key, "
        f"list_distinct({tokens('searched_name')}) AS toks FROM kept"
    ),
    "record_tokens": (
        f"SELECT orcid_id, list_distinct(flatten(list(coalesce({tokens('name')}, [])))) AS toks "
        "FROM variants GROUP BY orcid_id"
    ),
    "record_keys": (
        f"SELECT r.orcid_id, ({tokens('r.family_names')})[-1] AS block_key, t.toks "
        "FROM reg r JOIN record_tokens t ON r.orcid_id = t.orcid_id"
    ),
    "block_pairs": (
        "SELECT a.agent_id, a.searched_name, r.orcid_id, a.block_key, "
        "len(list_filter(a.toks, lambda x: list_contains(r.toks, x)))::INTEGER AS relevance "
        "FROM agent_keys a JOIN record_keys r ON a.block_key = r.block_key "
        "WHERE a.block_key IS NOT NULL AND r.block_key IS NOT NULL"
    ),
    "blocked": (
        "SELECT *, row_number() OVER (PARTITION BY agent_id ORDER BY relevance DESC, orcid_id ASC)::INTEGER AS rank "
        "FROM block_pairs"
    ),
    "slice": "SELECT * FROM blocked WHERE rank > 0 AND rank <= 6",
    "pair_rows": (
        "SELECT s.agent_id, s.searched_name, s.orcid_id, s.rank, v.ord, v.field, v.name "
        "FROM slice s JOIN variants v ON s.orcid_id = v.orcid_id"
    ),
    "distinct_pairs": "SELECT DISTINCT searched_name AS a, name AS b FROM pair_rows",
    "pair_lcs": f"SELECT a, b, {lcs('a', 'b')} AS l FROM distinct_pairs",
    "pair_scores": (
        f"SELECT p.*, {ratio('p.searched_name', 'p.name', 'c.l')} AS score FROM pair_rows p "
        "LEFT JOIN pair_lcs c ON p.searched_name IS NOT DISTINCT FROM c.a AND p.name IS NOT DISTINCT FROM c.b"
    ),
    "best": (
        "SELECT agent_id, searched_name, orcid_id, field AS best_match_source_field, name AS target_name, score "
        "FROM pair_scores QUALIFY row_number() OVER (PARTITION BY agent_id, orcid_id ORDER BY score DESC, ord ASC) = 1"
    ),
    "match_records": (
        "SELECT agent_id, searched_name AS full_name, CASE WHEN score >= 50 THEN target_name END AS target_name, "
        "CASE WHEN score >= 50 THEN best_match_source_field END AS best_match_source_field, orcid_id, "
        "CASE WHEN score >= 50 THEN score END AS match_confidence FROM best"
    ),
    "passed": "SELECT * FROM match_records WHERE match_confidence >= 70",
    "failed": "SELECT * FROM match_records WHERE match_confidence IS NULL OR match_confidence < 70",
}


def with_ctes(select: str, upto: str | None = None, overrides: dict[str, str] | None = None) -> str:
    """``WITH`` every shared CTE (in dependency order, up to ``upto``), then ``select``."""
    names = list(CTES)
    if upto is not None:
        names = names[: names.index(upto) + 1]
    body = {**CTES, **(overrides or {})}
    parts = [f"{n} AS ({body[n]})" for n in names]
    return "WITH " + ",\n".join(parts) + "\n" + select


def _d(x: str) -> str:
    return f"CAST({x} AS DOUBLE)"


def _ratio_unrounded(x: str, y: str) -> str:
    n = f"(length({x}) + length({y}))"
    return (
        f"(CASE WHEN {n} = 0 THEN {_d('100.0')} ELSE {_d('100.0')} * ({_d('1.0')} - "
        f"{_d(f'{n} - 2 * ({lcs(x, y)})')} / {_d(n)}) END)"
    )


def _partial(x: str, y: str) -> str:
    short = f"(CASE WHEN length({x}) <= length({y}) THEN {x} ELSE {y} END)"
    long = f"(CASE WHEN length({x}) <= length({y}) THEN {y} ELSE {x} END)"
    m = f"least(length({x}), length({y}))"
    best = (
        f"list_max(list_transform(range(1, length({long}) - {m} + 2), "
        f"lambda wi: {lcs(short, f'substr({long}, wi::INTEGER, {m})')}))"
    )
    return (
        f"(CASE WHEN {m} = 0 THEN {_d('0.0')} ELSE {_d('100.0')} * ({_d('1.0')} - "
        f"{_d(f'2 * {m} - 2 * {best}')} / {_d(f'2 * {m}')}) END)"
    )


WEIGHTED_CTES = {
    "wr_prep": (
        "SELECT a, b, trim(lower(regexp_replace(regexp_replace(a, '[^\\x00-\\x7F]', '', 'g'), '[^A-Za-z0-9_]', ' ', 'g'))) AS pa, "
        "trim(lower(regexp_replace(regexp_replace(b, '[^\\x00-\\x7F]', '', 'g'), '[^A-Za-z0-9_]', ' ', 'g'))) AS pb FROM wr_pairs"
    ),
    "wr_words": (
        "SELECT *, list_filter(string_split_regex(pa, ' +'), lambda t: t <> '') AS wa, "
        "list_filter(string_split_regex(pb, ' +'), lambda t: t <> '') AS wb FROM wr_prep"
    ),
    "wr_sets": (
        "SELECT *, array_to_string(list_sort(wa), ' ') AS sort_a, array_to_string(list_sort(wb), ' ') AS sort_b, "
        "list_distinct(wa) AS sa, list_distinct(wb) AS sb FROM wr_words"
    ),
    "wr_strings": (
        "SELECT *, array_to_string(list_sort(list_filter(sa, lambda t: list_contains(sb, t))), ' ') AS sect, "
        "array_to_string(list_sort(list_filter(sa, lambda t: NOT list_contains(sb, t))), ' ') AS rest_a, "
        "array_to_string(list_sort(list_filter(sb, lambda t: NOT list_contains(sa, t))), ' ') AS rest_b FROM wr_sets"
    ),
    "wr_flags": (
        "SELECT *, trim(sect || ' ' || rest_a) AS c_ab, trim(sect || ' ' || rest_b) AS c_ba, "
        "length(pa) > 0 AND length(pb) > 0 AS usable, "
        "CASE WHEN least(length(pa), length(pb)) > 0 THEN CAST(greatest(length(pa), length(pb)) AS DOUBLE) / "
        "CAST(least(length(pa), length(pb)) AS DOUBLE) END AS r FROM wr_strings"
    ),
    "wr_parts": (
        "SELECT a, b, usable, r, "
        f"CASE WHEN usable THEN {_ratio_unrounded('pa', 'pb')} END AS base, "
        f"CASE WHEN usable AND r < 1.5 THEN {_ratio_unrounded('sort_a', 'sort_b')} END AS tsort, "
        f"CASE WHEN usable AND r < 1.5 THEN greatest({_ratio_unrounded('sect', 'c_ab')}, {_ratio_unrounded('sect', 'c_ba')}, "
        f"{_ratio_unrounded('c_ab', 'c_ba')}) END AS tset, "
        f"CASE WHEN usable AND r >= 1.5 THEN {_partial('pa', 'pb')} END AS p0, "
        f"CASE WHEN usable AND r >= 1.5 THEN {_partial('sort_a', 'sort_b')} END AS psort, "
        f"CASE WHEN usable AND r >= 1.5 THEN greatest({_partial('sect', 'c_ab')}, {_partial('sect', 'c_ba')}, "
        f"{_partial('c_ab', 'c_ba')}) END AS pset FROM wr_flags"
    ),
    "wr_scores": (
        "SELECT a, b, CASE WHEN NOT usable THEN 0 WHEN r < 1.5 THEN CAST(round_even(greatest(base, "
        "CAST(0.95 AS DOUBLE) * tsort, CAST(0.95 AS DOUBLE) * tset), 0) AS INTEGER) ELSE CAST(round_even(greatest(base, "
        "(CASE WHEN r > 8 THEN CAST(0.6 AS DOUBLE) ELSE CAST(0.9 AS DOUBLE) END) * p0, "
        "(CAST(0.95 AS DOUBLE) * (CASE WHEN r > 8 THEN CAST(0.6 AS DOUBLE) ELSE CAST(0.9 AS DOUBLE) END)) * psort, "
        "(CAST(0.95 AS DOUBLE) * (CASE WHEN r > 8 THEN CAST(0.6 AS DOUBLE) ELSE CAST(0.9 AS DOUBLE) END)) * pset), 0) "
        "AS INTEGER) END AS score FROM wr_parts"
    ),
}


def weighted_sql(pairs_select: str, final_select: str) -> str:
    """Statement scoring name pairs by the weighted ratio.

    ``pairs_select`` must yield distinct ``a, b`` pairs (CTE ``wr_pairs``);
    ``final_select`` can join ``wr_scores`` (``a, b, score``).
    """
    base = with_ctes("SELECT 1", upto="pair_rows")
    body = base[len("WITH "): base.rindex("\nSELECT 1")]
    parts = [body, f"wr_pairs AS ({pairs_select})"] + [f"{k} AS ({v})" for k, v in WEIGHTED_CTES.items()]
    return "WITH " + ",\n".join(parts) + "\n" + final_select
