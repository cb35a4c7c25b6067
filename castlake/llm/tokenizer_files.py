"""Where tokenizer files lie. The driver reads them once; tasks get their bytes."""

from __future__ import annotations

import os


def tokenizer_bytes(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()
