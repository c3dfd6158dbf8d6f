import math
import os
from itemrec.operators.similarity import center_ratings
from itemrec.plans import training
from itemrec.plans.common import ratings


def test_sampled_model_is_a_model(spark, small_tables):
    rows = training.sampled_train_model(spark, small_tables).collect()
    for r in rows:
        sims = [e["similarity"] for e in r["top_items"]]
        assert 1 <= len(sims) <= 50 and all(0 < s <= 1 for s in sims) and sims == sorted(sims, reverse=True)
