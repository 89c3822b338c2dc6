"""A bounded memory of a function's results."""

from collections.abc import Callable

#: Entries that a worker remembers before it starts anew.
MEMO_ENTRIES = 300_000
#: Longer keys rarely return and would fill the memory; their results are computed each time.
MEMO_LENGTH = 128


class Memo(dict):
    """Remembers a function's results, and forgets all of them when there are ``MEMO_ENTRIES``."""

    def __init__(self, function: Callable):
        super().__init__()
        self.function = function

    def __missing__(self, key):
        value = self.function(key)
        if len(key) <= MEMO_LENGTH:
            if len(self) >= MEMO_ENTRIES:
                self.clear()
            self[key] = value
        return value
