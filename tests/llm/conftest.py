import pytest
from hypothesis import settings

from tillmark.llm.byte_bpe import ByteBpe

settings.register_profile("repeatable", deadline=None, database=None, derandomize=True)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def bpe() -> ByteBpe:
    return ByteBpe.from_file()
