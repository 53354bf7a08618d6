"""How staged rows are dealt into load runs: one run a day, or one for every delivery."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.cleaning import run_timestamp, utc_date


@dataclass(frozen=True)
class Runs:
    """``of`` tells a load time's run, as staged rows hold it in load_date; ``stamp`` gives a run's timestamp."""

    of: Callable[[Column | str], Column]
    stamp: Callable[[Column | str], Column]


def _itself(moment: Column | str) -> Column:
    return F.col(moment) if isinstance(moment, str) else moment


DAILY = Runs(of=utc_date, stamp=run_timestamp)
PER_DELIVERY = Runs(of=_itself, stamp=_itself)
