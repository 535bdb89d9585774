"""A compressed in-memory list. Like the decoder, this module is pickled by value for executors."""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, chain

_ITEMS_PER_PAGE = 64
_MAX_CACHED_PAGES = 32


class CompressedList:
    """Stores items in compressed pages, with a small LRU cache of decompressed pages."""

    def __init__(self, items: Iterable):
        pages, self._length = [], 0
        for page in batched(items, _ITEMS_PER_PAGE):
            pages.append(zlib.compress(pickle.dumps(page), 1))
            self._length += len(page)
        self._n_pages = len(pages)
        self._page = lru_cache(_MAX_CACHED_PAGES)(
            lambda n: pickle.loads(zlib.decompress(pages[n]))
        )

    def __getitem__(self, index: int):
        page_no, offset = divmod(range(self._length)[index], _ITEMS_PER_PAGE)
        return self._page(page_no)[offset]

    def __iter__(self) -> Iterator:
        return chain.from_iterable(map(self._page, range(self._n_pages)))
