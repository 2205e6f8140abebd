"""Reference SQL for the ranking queries, for checking results in DuckDB.

The iteration is unrolled into one materialised CTE per update; the edge set
is given as a SQL subquery over the stored tables.  Used by the tests to
compare the Spark plans with a plain relational formulation.
"""

from __future__ import annotations

LINK_EDGES_SQL = "SELECT src, dst FROM links WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> 0"
ALL_LINK_EDGES_SQL = "SELECT src, dst FROM links WHERE src IS NOT NULL AND dst IS NOT NULL"
DISTINCT_LINK_EDGES_SQL = f"SELECT DISTINCT src, dst FROM ({LINK_EDGES_SQL})"


def unrolled_rank_sql(
    edges_sql: str,
    iterations: int,
    damping: float = 0.85,
    sink: int | None = 0,
    final: str | None = None,
    start_sql: str | None = None,
    tele_sql: str | None = None,
    prefix: str = "",
    extra_ids_sql: str | None = None,
) -> str:
    """SQL computing ``r<iterations>(id, rank)`` by unrolled synchronous updates.

    ``start_sql`` ``(id, rank)`` replaces the uniform start (missing ids start
    at 0); ``tele_sql`` ``(id, t)`` replaces the uniform teleport vector.
    ``prefix`` adds CTEs in front of the generated ones.
    """
    d = repr(float(damping))
    sink_edge = f"e.dst = {sink}" if sink is not None else "FALSE"
    not_sink = f"dst <> {sink}" if sink is not None else "TRUE"
    parts = [
        f"e AS MATERIALIZED ({edges_sql})",
        "v AS MATERIALIZED (SELECT id, CAST(SUM(o) AS BIGINT) AS deg FROM ("
        f"SELECT src AS id, 1 AS o FROM e UNION ALL SELECT dst AS id, 0 AS o FROM e WHERE {not_sink}"
        + (f" UNION ALL SELECT id, 0 AS o FROM ({extra_ids_sql})" if extra_ids_sql else "")
        + ") GROUP BY id)",
        "nv AS MATERIALIZED (SELECT CAST(COUNT(*) AS DOUBLE) AS n FROM v)",
        (
            "r0 AS MATERIALIZED (SELECT v.id, CAST(1.0 AS DOUBLE) / nv.n AS rank FROM v, nv)"
            if start_sql is None
            else f"r0 AS MATERIALIZED (SELECT v.id, COALESCE(s.rank, CAST(0 AS DOUBLE)) AS rank FROM v LEFT JOIN ({start_sql}) s ON s.id = v.id)"
        ),
    ]
    if tele_sql is not None:
        parts.append(f"tv AS MATERIALIZED (SELECT v.id, COALESCE(t.t, CAST(0 AS DOUBLE)) AS t FROM v LEFT JOIN ({tele_sql}) t ON t.id = v.id)")
    if prefix:
        parts.insert(0, prefix)
    for i in range(1, iterations + 1):
        p = f"r{i - 1}"
        parts.append(
            f"dm{i} AS MATERIALIZED (SELECT COALESCE((SELECT SUM(r.rank / v.deg) FROM e JOIN {p} r ON r.id = e.src "
            f"JOIN v ON v.id = e.src WHERE {sink_edge}), 0) + COALESCE((SELECT SUM(r.rank) FROM {p} r JOIN v ON v.id = r.id "
            "WHERE v.deg = 0), 0) AS dm)"
        )
        parts.append(
            f"in{i} AS MATERIALIZED (SELECT e.dst AS id, SUM(r.rank / v.deg) AS mass FROM e JOIN {p} r ON r.id = e.src "
            f"JOIN v ON v.id = e.src WHERE NOT ({sink_edge}) GROUP BY e.dst)"
        )
        if tele_sql is None:
            parts.append(
                f"r{i} AS MATERIALIZED (SELECT v.id, (1 - {d}) / nv.n + {d} * (dm{i}.dm / nv.n + COALESCE(in{i}.mass, 0)) AS rank "
                f"FROM v CROSS JOIN nv CROSS JOIN dm{i} LEFT JOIN in{i} ON in{i}.id = v.id)"
            )
        else:
            parts.append(
                f"r{i} AS MATERIALIZED (SELECT v.id, (1 - {d}) * tv.t + {d} * (dm{i}.dm * tv.t + COALESCE(in{i}.mass, 0)) AS rank "
                f"FROM v JOIN tv ON tv.id = v.id CROSS JOIN dm{i} LEFT JOIN in{i} ON in{i}.id = v.id)"
            )
    body = "WITH " + ",\n".join(parts)
    return body + "\n" + (final if final is not None else f"SELECT id, rank FROM r{iterations}")


# Ranks of the link graph: valid rows, sink 0, d = 0.85, 10 updates.
LINK_RANKS_SQL = unrolled_rank_sql(LINK_EDGES_SQL, 10)
# One update from the uniform start.
LINK_ONE_UPDATE_SQL = unrolled_rank_sql(LINK_EDGES_SQL, 1)
# Every id a vertex, no sink.
RANK_WITHOUT_SINK_SQL = unrolled_rank_sql(ALL_LINK_EDGES_SQL, 10, sink=None)
# Distinct links only.
DISTINCT_LINK_RANKS_SQL = unrolled_rank_sql(DISTINCT_LINK_EDGES_SQL, 10)
# Dead-end mass entering each of the 10 updates.
LINK_DANGLING_TRACE_SQL = unrolled_rank_sql(
    LINK_EDGES_SQL,
    10,
    final=" UNION ALL ".join(f"SELECT {i} AS iteration, dm{i}.dm AS mass, dm{i}.dm / nv.n AS share FROM dm{i}, nv" for i in range(1, 11)),
)
# Rank mass per stored state 0..10.
LINK_RANK_MASS_SQL = unrolled_rank_sql(
    LINK_EDGES_SQL,
    10,
    final=" UNION ALL ".join(
        f"SELECT {i} AS iteration, SUM(rank) AS rank_sum, MIN(rank) AS min_rank, "
        f"CAST(SUM(CASE WHEN {i} > 0 AND rank < 0.15 / nv.n THEN 1 ELSE 0 END) AS BIGINT) AS below_floor FROM r{i}, nv GROUP BY nv.n"
        for i in range(0, 11)
    ),
)

# The latest node row of every id, cleaned (host lower-cased, url scheme and host lower-cased).
_TRIMMED_URL = "regexp_replace(url, '^\\s+|\\s+$', '', 'g')"
_URL_RE = "'^([A-Za-z][A-Za-z0-9+.\\-]*://)([^/?#]*)(.*)$'"
_LATEST_NODE_ROWS = f"""
SELECT node_id, url, host, first_seen, tu AS trimmed_url FROM (
  SELECT node_id, first_seen, tu,
    CASE WHEN regexp_matches(tu, {_URL_RE})
      THEN lower(regexp_extract(tu, {_URL_RE}, 1)) || lower(regexp_extract(tu, {_URL_RE}, 2)) || regexp_extract(tu, {_URL_RE}, 3)
      ELSE tu END AS url,
    lower(regexp_replace(host, '^\\s+|\\s+$', '', 'g')) AS host
  FROM (SELECT *, {_TRIMMED_URL} AS tu FROM nodes))
QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY first_seen DESC NULLS LAST, url) = 1
"""
LATEST_NODES_SQL = f"SELECT node_id, url, host, first_seen FROM ({_LATEST_NODE_ROWS})"
_NODE = f"nd AS MATERIALIZED ({_LATEST_NODE_ROWS})"
_RANKED = unrolled_rank_sql(LINK_EDGES_SQL, 10, prefix=_NODE, final="")
_WITH_HOST = "rh AS MATERIALIZED (SELECT r10.id, r10.rank, nd.host, nd.trimmed_url AS url, nd.first_seen FROM r10 LEFT JOIN nd ON nd.node_id = r10.id)"


def _ranked_with_hosts(final: str) -> str:
    return _RANKED.rstrip() + ",\n" + _WITH_HOST + "\n" + final


HOST_RANK_TOTALS_SQL = _ranked_with_hosts("SELECT host, COUNT(*) AS vertices, SUM(rank) AS rank_sum, MAX(rank) AS max_rank FROM rh GROUP BY host")
RANK_WITHIN_HOST_SQL = _ranked_with_hosts(
    "SELECT host, id, rank, CAST(row_number() OVER (PARTITION BY host ORDER BY rank DESC, id) AS INTEGER) AS position, "
    "rank / SUM(rank) OVER (PARTITION BY host) AS share FROM rh WHERE host IS NOT NULL"
)
RANK_TOP_K_PER_HOST_SQL = _ranked_with_hosts(
    "SELECT host, position, id, rank FROM (SELECT host, id, rank, CAST(row_number() OVER (PARTITION BY host ORDER BY rank DESC, id) AS INTEGER) "
    "AS position FROM rh WHERE host IS NOT NULL) WHERE position <= 3"
)
RANK_ROLLUP_BY_HOST_MONTH_SQL = _ranked_with_hosts(
    "SELECT host, month, CASE GROUPING(host, month) WHEN 0 THEN 'host_month' WHEN 1 THEN 'host' ELSE 'all' END AS level, "
    "COUNT(*) AS vertices, SUM(rank) AS rank_sum FROM (SELECT *, CAST(date_trunc('month', timezone('UTC', first_seen)) AS DATE) AS month FROM rh) "
    "GROUP BY GROUPING SETS ((host, month), (host), ())"
)
TOP_RANKED_NODES_SQL = _ranked_with_hosts(
    "SELECT CAST(row_number() OVER (ORDER BY rank DESC, id) AS INTEGER) AS position, id, rank, url FROM rh ORDER BY rank DESC, id LIMIT 100"
)
_PRIOR_LATEST = "SELECT node_id AS id, rank FROM prior_ranks QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY computed_at DESC) = 1"
_USABLE = "CASE WHEN rank IS NOT NULL AND NOT isnan(rank) AND rank >= 0 AND NOT isinf(rank) THEN rank END"
RANK_CHANGES_VS_PRIOR_SQL = unrolled_rank_sql(
    LINK_EDGES_SQL,
    10,
    final=(
        f"SELECT r10.id, r10.rank, p.u / (SELECT SUM(p2.u) FROM (SELECT id, {_USABLE} AS u FROM ({_PRIOR_LATEST})) p2 JOIN r10 x ON x.id = p2.id) AS prior, "
        f"r10.rank - p.u / (SELECT SUM(p2.u) FROM (SELECT id, {_USABLE} AS u FROM ({_PRIOR_LATEST})) p2 JOIN r10 x ON x.id = p2.id) AS change "
        f"FROM r10 LEFT JOIN (SELECT id, {_USABLE} AS u FROM ({_PRIOR_LATEST})) p ON p.id = r10.id"
    ),
)
RANK_FROM_PRIOR_START_SQL = unrolled_rank_sql(
    LINK_EDGES_SQL,
    10,
    start_sql=(
        "SELECT node_id AS id, COALESCE(CASE WHEN rank IS NOT NULL AND NOT isnan(rank) AND rank >= 0 AND NOT isinf(rank) THEN rank END, 0) AS rank "
        "FROM prior_ranks QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY computed_at DESC, rank IS NULL, "
        "CASE WHEN isnan(rank) THEN '-Infinity'::DOUBLE ELSE rank END DESC) = 1"
    ),
)
_POSITIVE_PRIOR = f"SELECT id, u FROM (SELECT id, {_USABLE} AS u FROM ({_PRIOR_LATEST})) WHERE u > 0"
PRIOR_BIASED_RANK_SQL = unrolled_rank_sql(
    LINK_EDGES_SQL,
    10,
    start_sql=f"SELECT p.id, p.u / SUM(p.u) OVER () AS rank FROM ({_POSITIVE_PRIOR}) p JOIN v ON v.id = p.id",
    tele_sql=f"SELECT p.id, p.u / SUM(p.u) OVER () AS t FROM ({_POSITIVE_PRIOR}) p JOIN v ON v.id = p.id",
)
_BEST_HOST = (
    "SELECT nd.host FROM v JOIN nd ON nd.node_id = v.id WHERE nd.host IS NOT NULL GROUP BY nd.host ORDER BY COUNT(*) DESC, nd.host LIMIT 1"
)
_PERSONAL = f"SELECT v.id, 1.0 / COUNT(*) OVER () AS t FROM v JOIN nd ON nd.node_id = v.id WHERE nd.host = ({_BEST_HOST})"
PERSONALIZED_RANK_SQL = unrolled_rank_sql(
    LINK_EDGES_SQL,
    10,
    prefix=_NODE,
    start_sql=_PERSONAL.replace(" AS t ", " AS rank "),
    tele_sql=_PERSONAL,
)

_INNER = "SELECT src, dst FROM links WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> 0 AND dst <> 0"
HOST_LINK_GRAPH_SQL = f"""
WITH {_NODE}, h AS (SELECT node_id AS id, host FROM nd WHERE host IS NOT NULL)
SELECT a.host AS src_host, b.host AS dst_host, COUNT(*) AS links, COUNT(DISTINCT e.src) AS pages
FROM ({_INNER}) e JOIN h a ON a.id = e.src JOIN h b ON b.id = e.dst GROUP BY a.host, b.host
"""
_HOST_EDGES = (
    f"SELECT DISTINCT a.host AS src, b.host AS dst FROM ({_INNER}) e JOIN (SELECT node_id AS id, host FROM nd WHERE host IS NOT NULL) a "
    "ON a.id = e.src JOIN (SELECT node_id AS id, host FROM nd WHERE host IS NOT NULL) b ON b.id = e.dst WHERE a.host <> b.host"
)
HOST_RANK_SQL = unrolled_rank_sql(_HOST_EDGES, 10, sink=None, prefix=_NODE, final="SELECT id AS host, rank FROM r10")
NODE_LINK_SUMMARY_SQL = f"""
WITH {_NODE}, e AS ({_INNER}),
d AS (SELECT id, SUM(o) AS o, SUM(i) AS i FROM (SELECT src AS id, 1 AS o, 0 AS i FROM e UNION ALL SELECT dst, 0, 1 FROM e) GROUP BY id)
SELECT nd.host, COUNT(*) AS pages, CAST(SUM(CASE WHEN d.o > 0 THEN 1 ELSE 0 END) AS BIGINT) AS linking_pages,
  CAST(COALESCE(SUM(d.o), 0) AS BIGINT) AS out_links, CAST(COALESCE(SUM(d.i), 0) AS BIGINT) AS in_links
FROM nd LEFT JOIN d ON d.id = nd.node_id WHERE nd.host IS NOT NULL GROUP BY nd.host
"""
NORMALIZE_PRIOR_RANKS_SQL = f"SELECT id, u / SUM(u) OVER () AS rank FROM ({_POSITIVE_PRIOR})"
ATTACH_RANKS_SQL = f"""
WITH e AS ({LINK_EDGES_SQL}),
adj AS (SELECT id, COALESCE(list_sort(list(nb) FILTER (WHERE nb IS NOT NULL)), []) AS neighbors FROM (
  SELECT src AS id, dst AS nb FROM e UNION ALL SELECT dst, NULL FROM e WHERE dst <> 0) GROUP BY id)
SELECT adj.id, p.rank, adj.neighbors FROM adj JOIN ({_PRIOR_LATEST}) p ON p.id = adj.id
"""
TOP_RANK_MOVERS_SQL = unrolled_rank_sql(
    LINK_EDGES_SQL,
    10,
    final=(
        f"SELECT direction, CAST(position AS INTEGER) AS position, id, change FROM ("
        f"SELECT 'up' AS direction, row_number() OVER (ORDER BY change DESC, id) AS position, id, change FROM ({RANK_CHANGES_VS_PRIOR_SQL.split(chr(10))[-1]}) WHERE change IS NOT NULL "
        f"UNION ALL SELECT 'down', row_number() OVER (ORDER BY change ASC, id), id, change FROM ({RANK_CHANGES_VS_PRIOR_SQL.split(chr(10))[-1]}) WHERE change IS NOT NULL"
        f") WHERE position <= 50"
    ),
)
MERGE_RANK_TABLE_SQL = unrolled_rank_sql(
    LINK_EDGES_SQL,
    10,
    final=(
        f"SELECT COALESCE(r10.id, p.id) AS id, CASE WHEN r10.id IS NOT NULL THEN r10.rank ELSE p.rank END AS rank, "
        f"CASE WHEN r10.id IS NOT NULL THEN 'new' ELSE 'prior' END AS source FROM r10 FULL JOIN ({_PRIOR_LATEST}) p ON p.id = r10.id"
    ),
)
_VALID_CHANGES = (
    "SELECT DISTINCT ON (change_id) * FROM link_changes WHERE src IS NOT NULL AND dst IS NOT NULL "
    "AND lower(regexp_replace(op, '^\\s+|\\s+$', '', 'g')) IN ('add', 'remove')"
)
_LAST_CHANGE = (
    f"SELECT src, dst, lower(regexp_replace(op, '^\\s+|\\s+$', '', 'g')) = 'add' AS present FROM ({_VALID_CHANGES}) "
    "QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY changed_at DESC, change_id DESC) = 1"
)
CURRENT_EDGES_SQL = (
    f"SELECT COALESCE(b.src, c.src) AS src, COALESCE(b.dst, c.dst) AS dst FROM "
    f"(SELECT DISTINCT src, dst FROM links WHERE src IS NOT NULL AND dst IS NOT NULL) b "
    f"FULL JOIN ({_LAST_CHANGE}) c ON c.src = b.src AND c.dst = b.dst WHERE COALESCE(c.present, TRUE)"
)
INCREMENTAL_RANK_REFRESH_SQL = unrolled_rank_sql(
    f"SELECT src, dst FROM ({CURRENT_EDGES_SQL}) WHERE src <> 0",
    10,
    start_sql=f"SELECT id, COALESCE({_USABLE}, 0) AS rank FROM ({_PRIOR_LATEST})",
)
_K = "(SELECT 4 * COUNT(*) FROM nation)"
CHAIN_EDGES_SQL = f"SELECT i AS src, CASE WHEN i % {_K} = 0 THEN 0 ELSE i + 1 END AS dst FROM range(1, {_K} * {_K} + 1) t(i)"
CHAIN_VERTICES_SQL = (
    f"SELECT i AS id, 1.0 / ({_K} * {_K}) AS rank, [CASE WHEN i % {_K} = 0 THEN 0 ELSE i + 1 END] AS neighbors FROM range(1, {_K} * {_K} + 1) t(i)"
)
RANK_CHAIN_GRAPH_SQL = unrolled_rank_sql(CHAIN_EDGES_SQL, 3)

_SNAP = "SELECT DISTINCT ON (run_id, iteration, id) * FROM rank_snapshots"
_COMMITTED = "SELECT DISTINCT run_id, iteration FROM snapshot_commits"
SNAPSHOT_RUN_STATUS_SQL = f"""
WITH s AS ({_SNAP}), c AS ({_COMMITTED}),
p AS (SELECT run_id, iteration, COUNT(*) AS vertices, SUM(rank) AS rank_sum FROM s GROUP BY run_id, iteration)
SELECT p.run_id, p.iteration, c.run_id IS NOT NULL AS committed, p.vertices, p.rank_sum,
  COALESCE(p.vertices = f.vertices, FALSE) AS complete
FROM p LEFT JOIN c ON c.run_id = p.run_id AND c.iteration = p.iteration
LEFT JOIN (SELECT run_id, vertices FROM p WHERE iteration = 1) f ON f.run_id = p.run_id
"""
SNAPSHOT_RANK_DELTAS_SQL = f"""
WITH s AS ({_SNAP}), c AS ({_COMMITTED}),
pairs AS (SELECT a.run_id, a.iteration FROM c a JOIN c b ON b.run_id = a.run_id AND b.iteration = a.iteration - 1 WHERE a.iteration > 1),
cur AS (SELECT s.run_id, s.iteration, s.id, s.rank FROM s JOIN pairs USING (run_id, iteration)),
prv AS (SELECT s.run_id, s.iteration + 1 AS iteration, s.id, s.rank FROM s JOIN pairs ON pairs.run_id = s.run_id AND pairs.iteration = s.iteration + 1)
SELECT COALESCE(cur.run_id, prv.run_id) AS run_id, COALESCE(cur.iteration, prv.iteration) AS iteration,
  SUM(abs(COALESCE(cur.rank, 0) - COALESCE(prv.rank, 0))) AS l1, MAX(abs(COALESCE(cur.rank, 0) - COALESCE(prv.rank, 0))) AS max_change
FROM cur FULL JOIN prv ON cur.run_id = prv.run_id AND cur.iteration = prv.iteration AND cur.id = prv.id GROUP BY 1, 2
"""
LATEST_RUN_RANKS_SQL = f"""
WITH s AS ({_SNAP}), last AS (SELECT run_id, MAX(iteration) AS iteration FROM snapshot_commits GROUP BY run_id)
SELECT s.run_id, s.iteration, s.id, s.rank, s.neighbors FROM s JOIN last USING (run_id, iteration)
"""

_LINE_RE = "'^#([^@]*)@([^@]*)@\\[([^\\]\\[]*)\\]#$'"
_PARSED_LINES = f"""
SELECT value, shaped, id, rank, nbs,
  shaped AND id IS NOT NULL AND rank IS NOT NULL AND NOT isnan(rank) AND NOT isinf(rank) AND list_ok AS ok,
  TRY_CAST(regexp_extract(t, '^#(-?[0-9]+)@', 1) AS BIGINT) AS line_id
FROM (
  SELECT value, t, regexp_matches(t, {_LINE_RE}) AS shaped,
    CASE WHEN regexp_matches(regexp_extract(t, {_LINE_RE}, 1), '^-?[0-9]+$') THEN TRY_CAST(regexp_extract(t, {_LINE_RE}, 1) AS BIGINT) END AS id,
    CASE WHEN regexp_matches(regexp_extract(t, {_LINE_RE}, 2), '^(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?$')
      THEN TRY_CAST(regexp_extract(t, {_LINE_RE}, 2) AS DOUBLE) END AS rank,
    CASE WHEN regexp_replace(regexp_extract(t, {_LINE_RE}, 3), '^\\s+|\\s+$', '', 'g') = '' THEN CAST([] AS BIGINT[])
      ELSE list_transform(string_split(regexp_extract(t, {_LINE_RE}, 3), ','), lambda x: TRY_CAST(regexp_replace(x, '^\\s+|\\s+$', '', 'g') AS BIGINT)) END AS nbs,
    regexp_replace(regexp_extract(t, {_LINE_RE}, 3), '^\\s+|\\s+$', '', 'g') = ''
      OR list_bool_and(list_transform(string_split(regexp_extract(t, {_LINE_RE}, 3), ','),
           lambda x: regexp_matches(x, '^\\s*-?[0-9]+\\s*$') AND TRY_CAST(regexp_replace(x, '^\\s+|\\s+$', '', 'g') AS BIGINT) IS NOT NULL)) AS list_ok
  FROM (SELECT value, regexp_replace(value, '^\\s+|\\s+$', '', 'g') AS t FROM vertex_lines))
"""
_AGREE = f"SELECT id, COUNT(*) AS lines, COUNT(DISTINCT (rank, nbs)) AS variants FROM ({_PARSED_LINES}) WHERE ok GROUP BY id"
VERTEX_RECORDS_SQL = (
    f"SELECT DISTINCT p.id, p.rank, p.nbs AS neighbors FROM ({_PARSED_LINES}) p JOIN ({_AGREE}) a ON a.id = p.id WHERE p.ok AND a.variants = 1"
)
VALIDATE_VERTEX_LINES_SQL = (
    f"SELECT p.value, p.line_id AS id, p.ok AND COALESCE(a.variants = 1, FALSE) AS ok FROM ({_PARSED_LINES}) p LEFT JOIN ({_AGREE}) a ON a.id = p.id"
)
CONFLICTING_VERTEX_RECORDS_SQL = f"SELECT id, lines, variants FROM ({_AGREE}) WHERE variants > 1"
RECORD_EDGES_SQL = f"SELECT id AS src, unnest(neighbors) AS dst FROM ({VERTEX_RECORDS_SQL})"
RECORD_LINKS_SQL = RECORD_EDGES_SQL + f" UNION ALL SELECT id, NULL FROM ({VERTEX_RECORDS_SQL}) WHERE len(neighbors) = 0"
RECORD_CONTRIBUTIONS_SQL = f"SELECT unnest(neighbors) AS dst, rank / len(neighbors) AS mass FROM ({VERTEX_RECORDS_SQL}) WHERE len(neighbors) > 0"
_REC = f"rec AS MATERIALIZED ({VERTEX_RECORDS_SQL})"


def _record_ranks_sql(iterations: int, final: str | None = None) -> str:
    return unrolled_rank_sql(
        "SELECT id AS src, unnest(neighbors) AS dst FROM rec WHERE id <> 0",
        iterations,
        prefix=_REC,
        start_sql="SELECT id, rank FROM rec",
        extra_ids_sql="SELECT id FROM rec WHERE id <> 0",
        final=final,
    )


_LISTS = "LEFT JOIN rec ON rec.id = {r}.id"
RECORD_RANK_STEP_SQL = _record_ranks_sql(1, "SELECT r1.id, r1.rank, COALESCE(rec.neighbors, CAST([] AS BIGINT[])) AS neighbors FROM r1 " + _LISTS.format(r="r1"))
RECORD_RANK_HISTORY_SQL = _record_ranks_sql(
    5,
    " UNION ALL ".join(
        f"SELECT {i} AS iteration, r{i}.id, r{i}.rank, COALESCE(rec.neighbors, CAST([] AS BIGINT[])) AS neighbors FROM r{i} " + _LISTS.format(r=f"r{i}")
        for i in range(1, 6)
    ),
)
RANK_VERTEX_FILES_SQL = _record_ranks_sql(
    10, "SELECT r10.id, r10.rank, COALESCE(rec.neighbors, CAST([] AS BIGINT[])) AS neighbors FROM r10 " + _LISTS.format(r="r10")
)

# Final tables of the streaming jobs.
STREAM_EDGES_SQL = "SELECT DISTINCT src, dst, seen_at, loaded_at FROM links WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> 0"
_COUNTED_LINKS = (
    "SELECT *, make_timestamp(CAST(floor(epoch_us(seen_at) / 3600000000) AS BIGINT) * 3600000000) AS window_start FROM links "
    "WHERE src IS NOT NULL AND dst IS NOT NULL AND seen_at IS NOT NULL AND dst <> 0 AND epoch_us(loaded_at) - epoch_us(seen_at) <= 172800000000"
)
STREAM_IN_DEGREE_WINDOWS_SQL = f"SELECT window_start, dst, COUNT(*) AS links FROM ({_COUNTED_LINKS}) GROUP BY window_start, dst"
STREAM_TOP_LINKED_HOURLY_SQL = (
    f"SELECT window_start, CAST(position AS INTEGER) AS position, dst, links FROM (SELECT *, row_number() OVER (PARTITION BY window_start "
    f"ORDER BY links DESC, dst) AS position FROM ({STREAM_IN_DEGREE_WINDOWS_SQL})) WHERE position <= 10"
)
STREAM_CHANGE_STATE_SQL = (
    f"SELECT src, dst, lower(regexp_replace(op, '^\\s+|\\s+$', '', 'g')) = 'add' AS present, changed_at FROM ({_VALID_CHANGES}) "
    "QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY changed_at DESC, change_id DESC) = 1"
)
STREAM_NEW_VERTICES_SQL = """
SELECT id, MIN(loaded_at) AS first_loaded_at, COUNT(*) AS rows FROM (
  SELECT src AS id, loaded_at FROM links WHERE src IS NOT NULL AND src <> 0
  UNION ALL SELECT dst, loaded_at FROM links WHERE dst IS NOT NULL AND dst <> 0 AND (src IS NULL OR src <> dst)) GROUP BY id
"""
STREAM_CHANGE_COUNTS_SQL = f"""
SELECT CAST(timezone('UTC', changed_at) AS DATE) AS day,
  CAST(SUM(CASE WHEN lower(regexp_replace(op, '^\\s+|\\s+$', '', 'g')) = 'add' THEN 1 ELSE 0 END) AS BIGINT) AS adds,
  CAST(SUM(CASE WHEN lower(regexp_replace(op, '^\\s+|\\s+$', '', 'g')) = 'remove' THEN 1 ELSE 0 END) AS BIGINT) AS removes,
  CAST(SUM(CASE WHEN epoch_us(arrived_at) - epoch_us(changed_at) > 86400000000 THEN 1 ELSE 0 END) AS BIGINT) AS late
FROM ({_VALID_CHANGES}) GROUP BY 1
"""

# One-step quantities of the uniform start over the link graph.
_E = LINK_EDGES_SQL
_V = f"SELECT DISTINCT id FROM (SELECT src AS id FROM ({_E}) UNION ALL SELECT dst FROM ({_E})) WHERE id <> 0"
_DEG = (
    f"e AS ({_E}), v AS (SELECT id, SUM(o) AS deg FROM (SELECT src AS id, 1 AS o FROM e UNION ALL SELECT dst, 0 FROM e WHERE dst <> 0) "
    "GROUP BY id), n AS (SELECT COUNT(*) AS n FROM v)"
)
LOWEST_ID_RANKS_SQL = unrolled_rank_sql(LINK_EDGES_SQL, 10, final="SELECT id, rank FROM r10 ORDER BY id LIMIT 100")
UNIFORM_RANKS_SQL = f"SELECT id, 1.0 / COUNT(*) OVER () AS rank FROM ({_V})"
START_WITH_SINK_SQL = f"SELECT id, 1.0 / COUNT(*) OVER () AS rank FROM ({_V}) UNION ALL SELECT 0, 0.0"
VERTEX_COUNT_SQL = f"SELECT COUNT(*) AS n FROM ({_V})"
OUT_DEGREES_SQL = (
    f"SELECT id, CAST(SUM(o) AS BIGINT) AS out_degree FROM (SELECT src AS id, 1 AS o FROM ({_E}) "
    f"UNION ALL SELECT dst, 0 FROM ({_E}) WHERE dst <> 0) GROUP BY id"
)
ADJACENCY_SQL = (
    "SELECT id, COALESCE(list_sort(list(nb) FILTER (WHERE nb IS NOT NULL)), []) AS neighbors FROM ("
    f"SELECT src AS id, dst AS nb FROM ({_E}) UNION ALL SELECT dst, NULL FROM ({_E}) WHERE dst <> 0) GROUP BY id"
)
LINKS_WITHOUT_SINK_SQL = "SELECT * FROM links WHERE dst IS NOT NULL AND dst <> 0"
INBOUND_FROM_START_SQL = (
    f"WITH {_DEG}, i AS (SELECT e.dst AS id, SUM(1.0 / n.n / v.deg) AS mass FROM e JOIN v ON v.id = e.src, n "
    "WHERE e.dst <> 0 GROUP BY e.dst) SELECT v.id, COALESCE(i.mass, 0.0) AS mass FROM v LEFT JOIN i ON i.id = v.id"
)
INBOUND_BY_DESTINATION_SQL = f"WITH {_DEG} SELECT e.dst, SUM(1.0 / n.n / v.deg) AS mass FROM e JOIN v ON v.id = e.src, n GROUP BY e.dst"
START_DANGLING_MASS_SQL = (
    f"WITH {_DEG}, m AS (SELECT COALESCE((SELECT SUM(1.0 / n.n / v.deg) FROM e JOIN v ON v.id = e.src, n WHERE e.dst = 0), 0) "
    "+ COALESCE((SELECT SUM(1.0 / n.n) FROM v, n WHERE v.deg = 0), 0) AS mass) SELECT mass, mass / n.n AS share FROM m, n"
)

# Total and largest absolute change of each of the 10 updates of the link graph.
LINK_CONVERGENCE_PROFILE_SQL = unrolled_rank_sql(
    LINK_EDGES_SQL,
    10,
    final=" UNION ALL ".join(
        f"SELECT {i} AS iteration, SUM(abs(a.rank - b.rank)) AS l1, MAX(abs(a.rank - b.rank)) AS max_change "
        f"FROM r{i} a JOIN r{i - 1} b ON a.id = b.id"
        for i in range(1, 11)
    ),
)

# Ranks of hosts whose page links to other hosts all count: one edge per page link.
_HOST_OF = "(SELECT node_id, host FROM nd WHERE host IS NOT NULL)"
WEIGHTED_HOST_RANK_SQL = unrolled_rank_sql(
    f"SELECT a.host AS src, b.host AS dst FROM links JOIN {_HOST_OF} a ON a.node_id = src JOIN {_HOST_OF} b ON b.node_id = dst "
    "WHERE src <> 0 AND dst <> 0 AND a.host <> b.host",
    10,
    sink=None,
    prefix=_NODE,
    final="SELECT id AS host, rank FROM r10",
)
# Rank that each host passes on to each other host.
HOST_RANK_FLOW_SQL = unrolled_rank_sql(
    LINK_EDGES_SQL,
    10,
    prefix=_NODE,
    final="SELECT *, mass / SUM(mass) OVER (PARTITION BY dst_host) AS share FROM ("
    "SELECT a.host AS src_host, b.host AS dst_host, COUNT(*) AS links, SUM(r10.rank / v.deg) AS mass "
    "FROM e JOIN r10 ON r10.id = e.src JOIN v ON v.id = e.src LEFT JOIN nd a ON a.node_id = e.src LEFT JOIN nd b ON b.node_id = e.dst "
    "WHERE e.dst <> 0 GROUP BY a.host, b.host)",
)
# Ranks of pages made of all vertices with the same address.
_PAGE_OF = (
    f"ids AS (SELECT src AS id FROM ({LINK_EDGES_SQL}) UNION SELECT dst FROM ({LINK_EDGES_SQL}) WHERE dst <> 0), "
    "pg AS MATERIALIZED (SELECT id, MIN(id) OVER (PARTITION BY COALESCE(NULLIF(regexp_replace(regexp_replace(url, '^http://', 'https://'), '/+$', ''), ''), "
    "CAST(id AS VARCHAR))) AS page FROM ids LEFT JOIN nd ON nd.node_id = id)"
)
MERGED_PAGE_RANKS_SQL = unrolled_rank_sql(
    f"SELECT a.page AS src, COALESCE(b.page, 0) AS dst FROM ({LINK_EDGES_SQL}) l JOIN pg a ON a.id = l.src LEFT JOIN pg b ON b.id = l.dst",
    10,
    prefix=f"{_NODE}, {_PAGE_OF}",
    final="SELECT r10.id, c.vertices, r10.rank FROM r10 JOIN (SELECT page, COUNT(*) AS vertices FROM pg GROUP BY page) c ON c.page = r10.id",
)
