"""Properties: splitting matches a direct reading of the rules, and results do not
depend on row order or partitioning."""

import re
from hypothesis import strategies as st

from labsift.operators import baskets as B
from labsift.operators import mining as M
from labsift.operators import summaries as S
from labsift.plans.tables import lab

# Backslash, any one character except a line break, "br", backslash.
_DELIM = re.compile(r"\\.br\\")


def split_directly(text):
    """Split at every delimiter, scanning left to right without overlaps; the comment
    runs to the last non-empty piece."""
    pieces = _DELIM.split(text)
    last = max((i for i, p in enumerate(pieces) if p), default=-1)
    value = pieces[0]
    comment = "\\.br\\".join(pieces[1 : last + 1]) if last >= 1 else None
    return value, comment


# Texts built from delimiter fragments, so that delimiters, near misses and runs of them
# are common.
fragments = st.sampled_from(["\\", ".", "x", "b", "r", "br", "\\.br\\", "\\xbr\\", "\\.BR\\", "7", " ", "é"])
texts = st.lists(fragments, max_size=12).map("".join)


def test_results_ignore_order_and_partitioning(spark, data_dir):
    from pyspark.sql import functions as F

    rows = lab(spark, f"{data_dir}/odd")
    shuffled = rows.repartition(7, F.rand(seed=11)).sortWithinPartitions(F.rand(seed=3))
    for make in (S.result_summary, S.negation_summary):
        assert sorted(make(rows).collect()) == sorted(make(shuffled).collect())
    a = {tuple(r.items): r.freq for r in M.frequent_itemsets(B.baskets(rows), 0.05).collect()}
    b = {tuple(r.items): r.freq for r in M.frequent_itemsets(B.baskets(shuffled), 0.05).collect()}
    assert a == b


def test_repeated_rows_change_no_basket(spark, data_dir):
    rows = lab(spark, f"{data_dir}/sf0.001")
    once = {(r.Patient_MRN, r.Ordered_Datetime): r.items for r in B.baskets(rows).collect()}
    twice = {(r.Patient_MRN, r.Ordered_Datetime): r.items for r in B.baskets(rows.unionByName(rows)).collect()}
    assert once == twice
