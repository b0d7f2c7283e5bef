"""Ship Python task code by value.

Modules whose functions run inside Python workers (pandas UDFs, grouped-map
and stateful functions) register here, so their code travels with the task
and executors need no copy of this package on their path.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
