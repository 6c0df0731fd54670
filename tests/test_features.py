"""Feature panel grain, compact storage and encodings."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import types as T
from seasoncast.operators import sinks as sk


def test_narrowest_integer_type_strictly_contains_the_range():
    assert isinstance(sk.narrow_integer(0, 127), T.ByteType)
    assert isinstance(sk.narrow_integer(0, 128), T.ShortType)
    assert isinstance(sk.narrow_integer(-32768, 5), T.ShortType)
    assert isinstance(sk.narrow_integer(0, 2 ** 40), T.LongType)
    assert isinstance(sk.narrow_integer(None, None), T.LongType)
