from collections.abc import Callable

import pytest

from brimline.llm.tokens import END_OF_DOCUMENT, TokenizerFile


@pytest.fixture(scope="session")
def tokenizer() -> TokenizerFile:
    return TokenizerFile.read()


@pytest.fixture(scope="session")
def closed_ids(tokenizer: TokenizerFile) -> Callable[[str | None], list[int]]:
    """Return a function that encodes a full text with ``tokenizers`` and appends END_OF_DOCUMENT."""
    reference = tokenizer.load()
    return lambda text: [
        *reference.encode(text or "", add_special_tokens=False).ids,
        END_OF_DOCUMENT,
    ]
