"""Every job that has a reference query agrees with it, on the small scale and
on the odd tables (nulls, repeated rows, repeated keys)."""

import pytest

from oracle import compare, duck_connection
from vitrine.plans import books, feedback, store, vehicles

MODULES = [vehicles, books, feedback, store]
PAIRS = [(m, name[:-4].lower()) for m in MODULES for name in dir(m)
         if name.endswith("_SQL") and not name.startswith("_") and hasattr(m, name[:-4].lower())]
FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("module,query", PAIRS, ids=[q for _, q in PAIRS])
def test_matches_reference(spark, data_root, folder, module, query):
    path = f"{data_root}/{folder}"
    con = duck_connection(path)
    df = getattr(module, query)(spark, path)
    only_spark, only_ref = compare(df, con, getattr(module, query.upper() + "_SQL"))
    assert not only_spark and not only_ref, (only_spark[:3], only_ref[:3])


def test_every_reference_query_is_checked():
    assert len(PAIRS) >= 30
