from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from tests.llm.corpus import PYTHON_OPERATORS
from tests.support import get_physical_plan


@pytest.fixture
def assert_native():
    """Yield an assertion that rejects Python operators, Cartesian products and nested loop joins.

    It checks the physical plans of the result and of every intermediate Parquet write.
    """
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        return original_parquet(writer, *args, **kwargs)

    def check_plans(result):
        forbidden_ops = (*PYTHON_OPERATORS, "CartesianProduct", "NestedLoopJoin")
        assert not [
            op
            for op in forbidden_ops
            for plan in [*plans, get_physical_plan(result)]
            if op in plan
        ]

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield check_plans
