"""Saved models by name and version.

Training publishes a finished run folder under a name; scoring loads the newest version, or
the one it is told to. Nothing is ever trained on the way to a forecast.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from barsmith.session import shared_root


class MissingModel(LookupError):
    """No model is saved under the name (and version) asked for."""
