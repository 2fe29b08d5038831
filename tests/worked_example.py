"""A small catalogue with hand-computed scores (all names and votes are made up)."""

import datetime as dt

from hybridrec.sources.catalog import Catalog

RATINGS = {
    1: {1: "100", 2: "80", 3: "60", 5: "90", 7: "70"},
    2: {1: "80", 2: "90", 4: "70", 5: "50", 7: "60"},
    3: {1: "50", 2: "40", 3: "100"},
    4: {1: "\\N", 2: "100", 6: "90"},
}

TAGS = [(1, "Alpha", "cont"), (2, "Beta", "tech"), (3, "Gamma", "ero"), (4, "Delta", "cont"), (5, "Epsilon", "misc")]

# (tag, novel, votes, spoiler levels); tag 9 is missing from the dictionary on purpose.
TAG_VOTES = [
    (1, 1, [3, 3, 2], [0, 0, 0]),
    (2, 1, [2, 2, 2, 2, 2], [1, 0, 0, 0, 0]),
    (3, 1, [3, 1], [0, 0]),
    (4, 1, [3, 3], [2, 2]),
    (9, 1, [1, 1], [0, 0]),
    (1, 2, [3, 2], [0, 0]),
    (2, 2, [1, 1], [0, 0]),
    (3, 2, [3, 3, 3], [0, 0, 0]),
    (4, 2, [2, 2], [1, 1]),
    (5, 2, [2, 1], [0, 0]),
    (1, 3, [-2, -1], [0, 0]),
    (9, 3, [3, 3], [0, 0]),
    (1, 4, [3], [0]),
    (2, 6, [3, 3, 3, 3, 3, 3], [0] * 6),
    (3, 7, [2, 2], [0, 0]),
]

TITLES = [
    (1, "en", "Moon Gate", None, True),
    (1, "ja", "月の門", "Tsuki no Mon", True),
    (2, "ja", "星の歌", "Hoshi no Uta", True),
    (2, "en", "Star Song", None, False),
    (3, "jp", "空", "Sora", True),
    (4, "jp", "海", None, True),
    (5, "de", "Wald", None, True),
    (6, "ja", "川", "Kawa", False),
    (7, "ja", "雪", "Yuki", True),
    (7, "zh", "雪", "Xue", True),
]

LIST_SCHEMA = (
    "member_id bigint, novel_id bigint, added timestamp, lastmod timestamp, vote_date timestamp, "
    "started date, finished date, vote string, notes string"
)


def catalog(spark) -> Catalog:
    t0 = dt.datetime(2020, 1, 1)
    entries = [
        (m, n, t0, t0, None, None, None, v, "") for m, votes in RATINGS.items() for n, v in votes.items()
    ]
    tag_votes = [
        (t, n, 100 + i, float(v), s, t0, False, "")
        for t, n, votes, levels in TAG_VOTES
        for i, (v, s) in enumerate(zip(votes, levels))
    ]
    return Catalog(
        novels=spark.createDataFrame([(n, "ja", 0) for n in range(1, 8)], "novel_id bigint, orig_lang string, length int"),
        titles=spark.createDataFrame(TITLES, "novel_id bigint, lang string, title string, latin string, official boolean"),
        list_entries=spark.createDataFrame(entries, LIST_SCHEMA),
        tag_defs=spark.createDataFrame(TAGS, "tag_id bigint, name string, category string"),
        tag_votes=spark.createDataFrame(
            tag_votes,
            "tag_id bigint, novel_id bigint, voter_id bigint, vote double, spoiler int, voted_at timestamp, "
            "ignored boolean, notes string",
        ),
    )
