"""Fixtures for the text operators."""

import pytest

from tallyvault.sources.folders import Scratch
from tests.llm.corpus import get_physical_plan


@pytest.fixture
def staged_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame staged during the test."""
    plans, original_stage = [], Scratch.stage

    def record_and_stage(scratch, df):
        plans.append(get_physical_plan(df))
        return original_stage(scratch, df)

    monkeypatch.setattr(Scratch, "stage", record_and_stage)
    return plans
