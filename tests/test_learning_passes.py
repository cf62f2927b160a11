"""Test that queries training a ceiling model make about one pass per tree, not one per level."""

from unittest.mock import patch

import pytest

from brimline.estimation.boosting import BoostingSettings, CeilingModel
from brimline.estimation.ensemble import Learned
from brimline.estimation.peers import PeerSettings
from brimline.queries import learning
from brimline.queries.network import OutletNetwork
from tests.support import data_dir, started_jobs

MODEL = BoostingSettings(trees=20)
ENSEMBLE = Learned(PeerSettings(starts=1), MODEL)
OPTIONS = {
    "ceiling_recovery": {"ensemble": ENSEMBLE},
    "ceiling_attribution": {"settings": MODEL},
    "estimate_potential": {"ensemble": ENSEMBLE},
    "ml_ceiling_holdout": {"settings": MODEL},
    "top_features": {"settings": MODEL},
    "cold_start_ceiling": {"settings": MODEL},
    "saved_model_scoring": {"settings": MODEL},
    "ml_ceiling": {"settings": MODEL},
}


@pytest.mark.parametrize("query", OPTIONS)
def test_fit_job_count_is_under_half_the_total_tree_levels(spark, features, query):
    original_fit, counts = CeilingModel.fit, []

    def fit_and_count_jobs(*args, **kwargs):
        with started_jobs(spark) as get_job_count:
            model = original_fit(*args, **kwargs)
            counts.append((model.trees.getNumTrees, get_job_count()))
        return model

    with patch.object(OutletNetwork, "matrix", lambda _: features):
        with patch.object(CeilingModel, "fit", fit_and_count_jobs):
            assert getattr(learning, query)(
                spark, data_dir("sf0.01"), **OPTIONS[query]
            ).collect()
    ((num_trees, num_jobs),) = counts
    assert num_trees == MODEL.trees and num_jobs < MODEL.trees * MODEL.depth / 2
