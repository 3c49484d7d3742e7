"""Session-scoped fixtures for shared models that are expensive to build."""

import pytest

from intake_analytics.llm.personal_data import Detector, fit_detector
from intake_analytics.llm.personal_examples import generate_labelled_sentences
from intake_analytics.llm.pieces import Codec, load_codec


@pytest.fixture(scope="session")
def detector(spark) -> Detector:
    return fit_detector(generate_labelled_sentences(spark))


@pytest.fixture(scope="session")
def codec(spark) -> Codec:
    return load_codec(spark)
