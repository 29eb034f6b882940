import pytest

from quillprint.llm.bpe import BytePairCodec
from quillprint.llm.queries import ENCODING_VOCABULARY
from quillprint.llm.support.pretokens import resolve_tokenizer_path


@pytest.fixture(scope="session")
def codec() -> BytePairCodec:
    return BytePairCodec.from_file(resolve_tokenizer_path(ENCODING_VOCABULARY))
