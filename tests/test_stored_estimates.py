"""The model stage stores only the estimates and the feature columns its reports need."""

from unittest.mock import patch

from brimline.estimation.boosting import BoostingSettings
from brimline.estimation.ensemble import Learned
from brimline.estimation.peers import PeerSettings
from brimline.plans import model
from brimline.sources.lake import MODEL_READY


def test_unneeded_feature_columns_are_dropped_after_scoring(lake, features):
    lake.write(MODEL_READY, features)
    ensemble = Learned(PeerSettings(groups=2, starts=1), BoostingSettings(trees=2))
    with patch.object(model, "write_analysis", wraps=model.write_analysis) as write_spy:
        assert model.build_predictions(lake, ensemble).count() == features.count()
    _, estimates_df = write_spy.call_args.args
    assert set(estimates_df.columns) & set(features.columns) == {
        *["outlet_id", "outlet_size_encoded"],
        *["txn_avg_monthly_volume", "txn_max_monthly_volume"],
    }
