"""Every job with reference SQL returns the same multiset of rows as DuckDB
running that SQL over the same Parquet tables."""

import os

import pytest

from rowsmith.plans import cooccurrence, course, customers, loads, pages, similar_users
from tests.compare import diff, duck_connection, duck_rows, spark_rows

MODULES = [customers, cooccurrence, similar_users, course, loads, pages]
CASES = [
    (mod, name[: -len("_SQL")].lower())
    for mod in MODULES
    for name in dir(mod)
    if name.endswith("_SQL")
]


@pytest.fixture(scope="module")
def roots(data_dir):
    out = {"sf0.001": os.path.join(data_dir, "sf0.001")}
    return out


@pytest.fixture(scope="module")
def duck(roots):
    return {k: duck_connection(v) for k, v in roots.items()}


@pytest.mark.parametrize("mod,name", CASES, ids=[n for _, n in CASES])
def test_matches_reference_sql(spark, roots, duck, mod, name):
    root = roots["sf0.001"]
    got = spark_rows(getattr(mod, f"{name}_job")(spark, root))
    want = duck_rows(duck["sf0.001"], getattr(mod, f"{name.upper()}_SQL"))
    assert got == want, diff(got, want)
    assert sum(got.values()) > 0 or name in {"similar_users", "candidate_jaccard", "lsh_candidate_pairs",
                                             "identical_url_sets", "url_recommendations", "url_dictionary_conflicts"}
