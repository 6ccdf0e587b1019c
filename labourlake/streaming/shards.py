"""Live state of each crawled shard, kept page by page.

The state of a shard holds a number per page (its valid rows), never a page
itself. An arriving page changes the totals directly. Only when an empty page
ends the shard earlier than known are the numbers behind it added up again.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from labourlake.operators.extract import with_listings
from labourlake.schemas import SHARD_KEY

SHARD_STATE = (
    "run_id bigint, uf string, tipo_codigo string, stop_pagina int, n_records bigint, n_missing bigint, complete boolean"
)

SHARD_ROW = Row(*[column.split()[0] for column in SHARD_STATE.split(", ")])

# Keyed state with several variables needs this state store.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
}


class ShardProcessor(StatefulProcessor):
    """Follows one shard; pages may arrive in any order and more than once."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.pages = handle.getMapState("pages", "pagina int", "n_valid int")
        self.totals = handle.getValueState("totals", "stop int, highest int, n_records bigint, n_captured bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        stop, highest, n_records, n_captured = self.totals.get() if self.totals.exists() else (None, 0, 0, 0)
        for page in rows:
            highest = max(highest, page.pagina)
            if page.failed or self.pages.containsKey((page.pagina,)):
                continue
            self.pages.updateValue((page.pagina,), (page.n_valid,))
            if stop is not None and page.pagina >= stop:
                continue
            n_records += page.n_valid
            n_captured += 1
            if page.n_valid == 0:
                stop = page.pagina
                kept = [n_valid for (pagina,), (n_valid,) in self.pages.iterator() if pagina < stop]
                n_records, n_captured = sum(kept), len(kept)
        self.totals.update((stop, highest, n_records, n_captured))
        n_missing = (highest if stop is None else stop - 1) - n_captured
        yield SHARD_ROW(*key, stop, n_records, n_missing, stop is not None and n_missing == 0)


def shard_states(pages: DataFrame) -> DataFrame:
    """The state of every shard that a batch of streamed listing pages touched.

    ``stop_pagina`` is the first page without a valid row, null if none came
    yet; ``n_records`` the valid rows before it; ``n_missing`` the pages before
    it (before the highest page seen, without one) that were not captured;
    ``complete`` whether the end is known and nothing is missing.
    """
    parsed = with_listings(pages.filter("pagina >= 1")).select(*SHARD_KEY, "pagina", "failed", "n_valid")
    return parsed.groupBy(*SHARD_KEY).transformWithState(ShardProcessor(), SHARD_STATE, "Update", "None")


# Executors may not have this package on their path; ship the processor by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
