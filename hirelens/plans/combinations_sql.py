"""DuckDB reference SQL for the queries in ``combinations``."""

from hirelens.plans.inputs_sql import (
    EXTERNAL,
    SEGMENT,
    distinct_mentions,
    mentions,
    select_ranked,
)

_COOCCURRENCE_MATRIX = f"""(
    WITH m AS (SELECT posting_id, skill FROM {mentions(SEGMENT)}),
    leaders AS (
        {select_ranked("SELECT skill, count(*) AS n FROM m GROUP BY skill", "n DESC, skill", 1, 15)}
    ),
    cells AS (
        SELECT rank AS rank_a, skill AS skill_a, n, unnest(range(1, 16)) AS rank_b FROM leaders
    ),
    seen AS (
        SELECT a.skill AS skill_a, b.skill, count(*) AS together
        FROM m a JOIN m b USING (posting_id) GROUP BY ALL
    )
    SELECT rank_a, rank_b, skill_a, skill AS skill_b, skill_a || ' + ' || skill AS skill_pair,
           if(rank_a = rank_b, cells.n, coalesce(together, 0)) AS co_occurrences
    FROM cells JOIN leaders ON rank_b = leaders.rank LEFT JOIN seen USING (skill_a, skill)
)"""

SKILL_COOCCURRENCE = (
    f"SELECT skill_a, skill_b, co_occurrences FROM {_COOCCURRENCE_MATRIX}"
)

SKILL_PAIRS = f"{SKILL_COOCCURRENCE} WHERE rank_a < rank_b AND co_occurrences > 0"

SKILL_PAIR_GRID = f"SELECT skill_pair, co_occurrences FROM {_COOCCURRENCE_MATRIX} WHERE rank_a < rank_b"

TOP_SKILL_PAIRS = f"""
SELECT row_number() OVER (ORDER BY co_occurrences DESC, rank_a, rank_b) AS rank,
       skill_pair, co_occurrences
FROM {_COOCCURRENCE_MATRIX} WHERE rank_a < rank_b QUALIFY rank <= 10"""

SKILL_PAIR_LIFT = f"""
WITH m AS (
    SELECT posting_id, skill, count(*) OVER (PARTITION BY skill) AS n FROM {distinct_mentions(EXTERNAL)}
)
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS together,
       a.n AS postings_a, b.n AS postings_b,
       together / a.n AS confidence_ab, together / b.n AS confidence_ba,
       count(*) * (SELECT count(*) FROM external_postings) / (a.n * b.n) AS lift
FROM m a JOIN m b ON a.posting_id = b.posting_id AND a.skill < b.skill
GROUP BY a.skill, b.skill, a.n, b.n HAVING together >= 5"""

FREQUENT_SKILL_SETS = f"""
WITH RECURSIVE m AS MATERIALIZED (SELECT posting_id, skill FROM {distinct_mentions(EXTERNAL)}),
grown AS (
    SELECT posting_id, [skill] AS skills FROM m
    UNION ALL
    SELECT posting_id, list_append(skills, skill) AS larger
    FROM grown JOIN m USING (posting_id)
    WHERE skill > skills[-1] AND len(skills) < 5
    QUALIFY count(*) OVER (PARTITION BY larger) * 200 >= (SELECT count(*) FROM external_postings)
)
SELECT skills, len(skills)::INTEGER AS set_size, count(*) AS postings,
       count(*) / (SELECT count(*) FROM external_postings) * 100 AS pct_of_postings
FROM grown WHERE len(skills) > 1 GROUP BY skills"""

SKILL_COMMUNITIES = f"""
WITH RECURSIVE strong AS MATERIALIZED (
    SELECT unnest([skill_a, skill_b]) AS skill, unnest([skill_b, skill_a]) AS other
    FROM ({SKILL_PAIR_LIFT}) WHERE together * 10 >= postings_a + postings_b - together
),
reachable AS (
    SELECT skill, other FROM strong
    UNION
    SELECT reachable.skill, strong.other
    FROM reachable JOIN strong ON reachable.other = strong.skill
)
SELECT skill, min(other) AS community, count(*) AS community_size FROM reachable GROUP BY skill"""
