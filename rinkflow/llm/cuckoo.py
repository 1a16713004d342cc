"""A cuckoo filter: compact set membership with deletions and no false negatives."""

from __future__ import annotations

import random

SLOTS = 4
KICKS = 200


class CuckooFilter:
    """A set of 16-byte keys held as 16-bit fingerprints in buckets of four.

    A key fits one of two buckets; a full pair pushes out another fingerprint.
    When a table is full, a larger one is added, so an insert never fails. A key
    may be deleted only if it was inserted before, and only while there is one
    table: in several, an equal fingerprint may be another key's.
    """

    def __init__(self, tables: list[bytes] | None = None, expected: int = 64):
        self.expected = expected
        self.tables = [memoryview(bytearray(t)).cast("H") for t in tables or []]

    def _places(self, key: bytes, table: memoryview) -> tuple[int, int, int]:
        buckets = len(table) // SLOTS
        fingerprint = int.from_bytes(key[:2], "little") or 1
        first = int.from_bytes(key[2:10], "little") & (buckets - 1)
        return fingerprint, first, self._other(first, fingerprint, buckets)

    @staticmethod
    def _other(bucket: int, fingerprint: int, buckets: int) -> int:
        return bucket ^ (fingerprint * 0x5BD1E995 >> 7 & (buckets - 1))

    def _add_table(self) -> None:
        slots = max(2 * self.expected, 2 * len(self.tables[-1]) if self.tables else 0, 16)
        self.tables.append(memoryview(bytearray(2 << (slots - 1).bit_length())).cast("H"))

    @staticmethod
    def _put(table: memoryview, bucket: int, fingerprint: int) -> bool:
        for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
            if not table[slot]:
                table[slot] = fingerprint
                return True
        return False

    def insert(self, key: bytes) -> None:
        if not self.tables:
            self._add_table()
        table = self.tables[-1]
        fingerprint, first, second = self._places(key, table)
        if self._put(table, first, fingerprint) or self._put(table, second, fingerprint):
            return
        moves, bucket = [], second
        for _ in range(KICKS):
            slot = bucket * SLOTS + random.randrange(SLOTS)
            moves.append((slot, table[slot]))
            table[slot], fingerprint = fingerprint, table[slot]
            bucket = self._other(bucket, fingerprint, len(table) // SLOTS)
            if self._put(table, bucket, fingerprint):
                return
        for slot, held in reversed(moves):
            table[slot] = held
        self._add_table()
        self.insert(key)

    def _slot(self, key: bytes) -> tuple[memoryview, int] | None:
        for table in self.tables:
            fingerprint, first, second = self._places(key, table)
            for bucket in (first, second):
                for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                    if table[slot] == fingerprint:
                        return table, slot
        return None

    def __contains__(self, key: bytes) -> bool:
        return self._slot(key) is not None

    def delete(self, key: bytes) -> None:
        found = self._slot(key)
        if found:
            found[0][found[1]] = 0

    def to_bytes(self) -> list[bytes]:
        return [bytes(table) for table in self.tables]
