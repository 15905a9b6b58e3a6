from functools import partial

import pytest

from kentro.llm import jobs


@pytest.fixture(scope="session")
def models(spark, medium_tables) -> dict:
    fit_functions = jobs.toxicity_model, jobs.quality_model
    return {fit.__name__: fit(spark, medium_tables) for fit in fit_functions}


@pytest.fixture
def fitted_once(monkeypatch, models) -> None:
    """Make jobs and stages reuse the classifiers fitted on the medium tables to avoid refitting."""
    for name, model in models.items():
        monkeypatch.setattr(
            jobs, name, partial(lambda fitted_model, *_: fitted_model, model)
        )
