"""The shared inputs every job derives from one store of landed tables.

``Store(spark, base)`` reads the landed tables under ``base`` and builds the
cleaned history, the catalogue and the observation table lazily, once
per instance, so jobs that need several of them share one plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import observations as O
from ..operators.pairing import DEFAULT_BUCKET_US
from ..operators.requests import distinct_requests
from ..operators.residuals import PAIRING_INPUT_COLUMNS, RESIDUAL_COLUMNS, residual_rows
from ..sources import catalogue as C
from ..sources import history as H
from ..sources.tables import Tables


class Store:
    """Lazy derived tables of the landed store under ``base``."""

    def __init__(self, spark: SparkSession, base: str, *, engine: str = "arrow"):
        self.spark = spark
        self.base = base
        self.engine = engine
        self.tables = Tables(spark, base)
        self._of_run: dict[str, DataFrame] = {}

    @cached_property
    def flat_catalogue(self) -> DataFrame:
        return C.flatten_catalogue(self.tables.catalogue_pages)

    @cached_property
    def catalogue(self) -> DataFrame:
        return C.build_catalogue(self.flat_catalogue)

    @cached_property
    def history(self) -> DataFrame:
        return H.clean_history(self.tables.element_sets)

    @cached_property
    def pairing_history(self) -> DataFrame:
        """Clean history with only the columns residuals need, partitioned for pairing."""
        return H.clean_history(self.tables.element_sets, PAIRING_INPUT_COLUMNS, bucket_us=DEFAULT_BUCKET_US)

    @cached_property
    def residual_rows(self) -> DataFrame:
        return residual_rows(self.pairing_history, engine=self.engine)

    @cached_property
    def residuals(self) -> DataFrame:
        return self.residual_rows.select(*RESIDUAL_COLUMNS)

    def requested_history(self, requests: DataFrame) -> DataFrame:
        """Like ``pairing_history``, of the objects and windows of ``requests`` only; the rest is dropped at the scan."""
        objects = O.requested_objects(requests, self.catalogue, self.tables.ignore_list)
        landed = O.landed_in_windows(self.tables.element_sets, objects)
        return H.clean_history(landed, PAIRING_INPUT_COLUMNS, bucket_us=DEFAULT_BUCKET_US)

    @cached_property
    def observations(self) -> DataFrame:
        return self._observations(self.tables.run_requests)

    def _observations(self, requests: DataFrame) -> DataFrame:
        return O.launch_observations(self.requested_history(requests), requests, self.catalogue, self.tables.ignore_list, engine=self.engine)

    def run_observations(self, run: str | None) -> DataFrame:
        """Observation rows of run ``run`` (every run when None)."""
        if run is None:
            return self.observations
        if run not in self._of_run:
            # Requests that several runs share belong to the first of them, so they are merged before the run is picked.
            self._of_run[run] = self._observations(distinct_requests(self.tables.run_requests).where(F.col("run_name") == run))
        return self._of_run[run]
