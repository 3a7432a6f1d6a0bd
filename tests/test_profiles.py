from reachlens.operators import profiles
from reachlens.plans import ingest as plans
from tests.helpers import assert_same_rows, data_dir

SCHEMA = "influencer_id bigint, handle string, interests array<string>, languages array<string>, age int"


def test_one_spelling_per_value(spark):
    rows = [
        (1, "a", [" FOOD ", None, "Art & Music", "Food"], ["en-GB", "cs", "EN"], 20),
        (2, "b", ["Food", "music", "music"], ["en", " en", ""], None),
        (3, "c", None, [], 0),
        (4, "d", ["", None, " & "], None, 1),
        (5, "e", ["b", "B"], ["-x", "DE"], 1),
    ]
    clean = profiles.clean_profiles(spark.createDataFrame(rows, SCHEMA))
    found = {r.influencer_id: (r.interests, r.languages) for r in clean.collect()}
    assert found == {
        1: (["Food", "Art", "music"], ["en", "cs"]),
        2: (["Food", "music"], ["en"]),
        3: (None, []),
        4: ([], None),
        5: (["B"], ["DE"]),
    }


def test_matches_sql_and_cleaning_again_changes_nothing(spark):
    for folder in ("odd", "sf0.01"):
        clean = plans.clean_influencer_profiles(spark, data_dir(folder))
        assert_same_rows(clean, profiles.CLEAN_PROFILES_SQL, data_dir(folder))
        assert sorted(map(str, profiles.clean_profiles(clean).collect())) == sorted(map(str, clean.collect()))
        for column in ("interests", "languages"):
            values = {v for r in clean.select(column).collect() for v in r[0] or []}
            assert len({v.lower() for v in values}) == len(values)
