"""Test how often the panel is scanned when predicting from multiple forecast origins."""

from __future__ import annotations

from shelfcast.config import Season
from shelfcast.models import expected_demand
from shelfcast.models.dataset import History
from shelfcast.workspace import materialize


def test_panel_is_scanned_once_for_all_origins(spark, planted, monkeypatch):
    history = History.read(spark, planted, Season())
    panel_scan_flags = []

    def materialize_spy(df, name):
        panel_scan_flags.append(
            bool(set(df.inputFiles()) & set(history.panel.inputFiles()))
        )
        return materialize(df, name)

    monkeypatch.setattr(expected_demand, "materialize", materialize_spy)
    assert (
        expected_demand.predict_expected_units(
            history.panel, history.space, Season()
        ).count()
        == 100
    )
    assert sum(panel_scan_flags) == 1
