"""Lazy Silver and Gold layers over one set of raw inputs.

Each property builds its DataFrame once, so every job that uses a layer
several times hands Catalyst the same plan objects and exchanges are reused.
Nothing here runs until an action.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_SCORE, TXN_COLUMNS, ScoreConfig
from ..operators import features as FE
from ..operators import scoring as SC
from ..operators import silver as S
from ..sources.sinks import materialize
from ..sources.tables import RawInputs


class SilverLayer:
    """Lazy Silver tables. With ``materialize`` the distinct-line table (the
    one shuffle of the fact table) is written once when first used, for jobs
    that read it several times."""

    def __init__(self, raw: RawInputs, materialize: bool = False):
        self.raw = raw
        self.materialize = materialize

    @cached_property
    def outlets(self) -> DataFrame:
        return S.silver_outlets(self.raw.outlets)

    @cached_property
    def outlet_checks(self) -> DataFrame:
        return S.outlet_checks(self.raw.outlets)

    @cached_property
    def txn_groups(self) -> DataFrame:
        groups = S.outlet_line_groups(self.raw.txn, self.outlets)
        return materialize(groups, "line-groups") if self.materialize else groups

    @cached_property
    def lines(self) -> DataFrame:
        return S.silver_transactions_from(self.txn_groups, self.outlets)

    @cached_property
    def orphan_lines(self) -> DataFrame:
        return S.orphan_outlet_lines(self.txn_groups, self.outlets)

    @cached_property
    def txn_rejects(self) -> DataFrame:
        return S.transaction_rejects_from(self.txn_groups, self.outlets, self.lines, self.season)

    @cached_property
    def outlet_rejects(self) -> DataFrame:
        return S.outlet_rejects(self.raw.outlets)

    @cached_property
    def coords(self) -> DataFrame:
        return S.silver_coordinates(self.raw.coords)

    @cached_property
    def coord_rejects(self) -> DataFrame:
        return S.coordinate_rejects(self.raw.coords)

    @cached_property
    def season(self) -> DataFrame:
        return S.silver_seasonality(self.raw.seasonality)

    @cached_property
    def season_rejects(self) -> DataFrame:
        return S.seasonality_rejects(self.raw.seasonality)

    @cached_property
    def holidays_per_month(self) -> DataFrame:
        return S.holidays_per_month(self.raw.holidays)

    @cached_property
    def holiday_dates_per_month(self) -> DataFrame:
        return S.holidays_per_month(self.raw.holidays, distinct_dates=True)

    @cached_property
    def high_frequency(self) -> DataFrame:
        return S.high_frequency_review(self.raw.txn)

    @property
    def raw_lines(self) -> DataFrame:
        """Order lines as read, which reorder rates count."""
        return self.raw.txn


class SilverBefore(SilverLayer):
    """What ``silver`` knew before ``year`` began: earlier order lines, seasonality labels and holidays.

    Outlets and their coordinates have no date and stay whole.
    """

    def __init__(self, silver: SilverLayer, lines: DataFrame, year: int):
        super().__init__(silver.raw)
        self.outlets, self.coords = silver.outlets, silver.coords
        earlier = F.col("Year") < year
        self.lines = lines.where(earlier)
        self.season = silver.season.where(earlier)
        self.holidays_per_month = silver.holidays_per_month.where(earlier)
        self.holiday_dates_per_month = silver.holiday_dates_per_month.where(earlier)
        self.year = year

    @property
    def raw_lines(self) -> DataFrame:
        return self.raw.txn.where(F.col("Year") < self.year)


class SilverWithout(SilverLayer):
    """``silver`` as it would be if the clean order lines in ``removed`` had never come, nor any copy of them."""

    def __init__(self, silver: SilverLayer, lines: DataFrame, removed: DataFrame):
        super().__init__(silver.raw)
        self.removed = removed.select(*TXN_COLUMNS)
        self.lines = lines.join(self.removed, list(TXN_COLUMNS), "left_anti")

    @property
    def raw_lines(self) -> DataFrame:
        return self.raw.txn.join(self.removed, list(TXN_COLUMNS), "left_anti")


class GoldLayer:
    """Gold features and scores; ``silver`` may be a lazy layer or one read back from a lake.

    With ``materialize`` the clean lines are checkpointed when first used,
    since several aggregates read them. ``lines_written`` says that they already
    come from a table, and ``monthly`` holds their monthly volumes if those do too.
    """

    def __init__(
        self,
        silver: SilverLayer,
        cfg: ScoreConfig = DEFAULT_SCORE,
        materialize: bool = True,
        lines_written: bool = False,
        monthly: DataFrame | None = None,
    ):
        self.silver = silver
        self.cfg = cfg
        self.materialize = materialize
        self.lines_written = lines_written
        self.monthly = monthly

    def _keep(self, df: DataFrame) -> DataFrame:
        return materialize(df) if self.materialize else df

    @cached_property
    def lines(self) -> DataFrame:
        return self.silver.lines if self.lines_written else self._keep(self.silver.lines)

    @cached_property
    def aggregates(self) -> DataFrame:
        return FE.outlet_line_aggregates(self.lines, self.cfg)

    @cached_property
    def latest_jan(self) -> DataFrame:
        return FE.latest_january_seasonality(self.silver.season, self.cfg.target_month)

    @cached_property
    def uplift(self) -> DataFrame:
        s = self.silver
        per_month = s.holiday_dates_per_month if self.cfg.distinct_holiday_dates else s.holidays_per_month
        return FE.holiday_uplift(per_month, self.cfg.target_month, self.cfg.holiday_rate)

    @cached_property
    def context(self) -> DataFrame:
        agg = self.aggregates.select("Outlet_ID", "Distributor_ID")
        return FE.outlet_context(agg, self.silver.outlets, self.silver.coords, self.latest_jan, self.cfg)

    @cached_property
    def line_features(self) -> DataFrame:
        return FE.line_features(self.lines, self.silver.raw_lines, self.cfg, self.monthly)

    @cached_property
    def gold(self) -> DataFrame:
        """Gold rows: a table written once, and the few peer groups that are joined to it."""
        s = self.silver
        return FE.gold_of_outlets(self.line_features, s.outlets, s.coords, s.season, self.cfg)

    def scores_from(self, gold: DataFrame) -> DataFrame:
        return SC.score_gold(gold, self.uplift, self.cfg)

    @cached_property
    def scores(self) -> DataFrame:
        return self.scores_from(self.gold)


class GoldAtOnce(GoldLayer):
    """Gold for jobs that need no clean order lines besides: they are aggregated as they arrive and never written.

    ``best_month`` adds the largest monthly volume of each outlet, ``best_month_liters``.
    """

    def __init__(self, silver: SilverLayer, cfg: ScoreConfig = DEFAULT_SCORE, best_month: bool = False):
        super().__init__(silver, cfg)
        self.best_month = best_month

    @cached_property
    def line_features(self) -> DataFrame:
        return FE.line_features_at_once(self.silver.raw_lines, self.silver.outlets, self.cfg, self.best_month)
