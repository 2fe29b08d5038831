"""Tag lists (arrays) compared with DuckDB over the same sf0.001 tables."""

import duckdb

from hybridrec.plans import jobs

PROFILE_SQL = """
WITH p AS (SELECT tag_id, novel_id, avg(vote) * ln(count(*)) AS weight,
                  avg(CASE WHEN spoiler = 2 THEN 3.0 WHEN spoiler = 1 THEN 2.0 ELSE 1.0 END) AS sr
           FROM tag_votes GROUP BY 1, 2 HAVING NOT isnan(avg(vote))),
vis AS (SELECT p.novel_id, d.name, p.weight, d.category, p.sr FROM p JOIN tag_defs d USING (tag_id))
SELECT novel_id,
       list(name ORDER BY weight ASC, name DESC) FILTER (WHERE rk <= 3) AS all_top,
       list(name ORDER BY weight ASC, name DESC) FILTER (WHERE rk_safe <= 3 AND safe_ok) AS safe_top
FROM (SELECT *, row_number() OVER (PARTITION BY novel_id ORDER BY weight DESC, name) AS rk,
             category <> 'ero' AND sr < 1.2 AS safe_ok,
             row_number() OVER (PARTITION BY novel_id, category <> 'ero' AND sr < 1.2
                                ORDER BY weight DESC, name) AS rk_safe
      FROM vis)
GROUP BY novel_id
"""


def test_top_tags_and_profile_tags(spark, data_dir):
    sf = f"{data_dir}/sf0.001"
    con = duckdb.connect()
    for t in ("tag_votes", "tag_defs"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{sf}/{t}.parquet'")
    exp = {r[0]: (list(r[1] or []), list(r[2] or [])) for r in con.sql(PROFILE_SQL).fetchall()}
    top = {r.novel_id: [t.name for t in r.tags] for r in jobs.top_tags(spark, sf).collect()}
    assert top == {k: v[0] for k, v in exp.items() if v[0]}
    profile = {r.novel_id: [t.name for t in r.tags] for r in jobs.novel_profile(spark, sf).collect()}
    for novel_id, names in profile.items():
        assert names == exp.get(novel_id, ([], []))[1]


def test_attached_tags_follow_weight_then_name(spark, data_dir):
    from hybridrec.operators import ratings as R
    from hybridrec.operators import scoring as S
    from hybridrec.operators import tags as T

    sf = f"{data_dir}/sf0.001"
    con = duckdb.connect()
    for t in ("tag_votes", "tag_defs"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{sf}/{t}.parquet'")
    exp = dict(
        con.sql(
            """WITH p AS (SELECT tag_id, novel_id, avg(vote) * ln(count(*)) AS weight FROM tag_votes
                          GROUP BY 1, 2 HAVING NOT isnan(avg(vote)))
               SELECT p.novel_id, list(d.name ORDER BY p.weight DESC, d.name)
               FROM p JOIN tag_defs d USING (tag_id) WHERE d.category <> 'ero' GROUP BY 1"""
        ).fetchall()
    )
    tv, td = spark.read.parquet(f"{sf}/tag_votes.parquet"), spark.read.parquet(f"{sf}/tag_defs.parquet")
    r = R.valid_ratings(spark.read.parquet(f"{sf}/list_entries.parquet"))
    top = S.top_recommendations(r, T.tag_weights(tv), S.seed_frame(spark, [1, 2, 17]), 10)
    got = T.attach_tags(top, T.visible_tags(tv, td, safe=True)).collect()
    assert got and all([t.name for t in row.tags] == list(exp[row.novel_id]) for row in got)
    assert {row.novel_id for row in got} == {row.novel_id for row in top.collect()} & set(exp)
