"""Fixtures for the corpus tokenizer, its reference implementation and a session without AQE."""

import pytest
from tokenizers import Tokenizer

from sensorlake.llm import jobs
from sensorlake.llm.byte_bpe import ByteBpeTokenizer


@pytest.fixture(scope="session")
def tokenizer(spark):
    return ByteBpeTokenizer(spark, jobs.get_vocabulary_path(jobs.BYTE_BPE_FILE))


@pytest.fixture(scope="session")
def library_ids():
    reference_tokenizer = Tokenizer.from_file(
        jobs.get_vocabulary_path(jobs.BYTE_BPE_FILE)
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="session")
def unaided(spark):
    """Create a session with adaptive query execution and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session
