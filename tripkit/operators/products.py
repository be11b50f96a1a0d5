"""Products over all rows, exact at any length, and fingerprints of whole tables made from them.

A product of many numbers soon exceeds every column type, but its remainders by small primes don't. Each task multiplies the
remainders of its own rows and hands on a single row; those are multiplied the same way. Remainders by enough primes
determine the product itself.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Remainders stay below this, so that the product of two fits 64 bits.
LIMIT = 1 << 31
#: Primes of a fingerprint: tables that differ agree in it once in 10**19 times.
FINGERPRINT_PRIMES = 3


def largest_primes(count: int) -> list[int]:
    """The ``count`` largest primes below ``LIMIT``."""
    sieve = np.ones(int(LIMIT ** 0.5) + 2, bool)
    sieve[:2] = False
    for n in range(2, int(len(sieve) ** 0.5) + 1):
        sieve[n * n::n] = False
    small, found, n = np.flatnonzero(sieve), [], LIMIT - 1
    while len(found) < count:
        if (n % small).all():
            found.append(n)
        n -= 2
    return found


def _multiplied(primes: Sequence[int], of_hashes: bool):
    """A function for Arrow batches that multiplies remainders: of one column ``x``, or of those that an earlier step left."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, totals = 0, [1] * len(primes)
        for batch in batches:
            raw = "x" in batch.schema.names
            rows += len(batch) if raw else sum(batch.column("rows").to_pylist())
            for k, prime in enumerate(primes):
                x = batch.column("x" if raw else f"r{k}").to_numpy(zero_copy_only=False)
                x = x % (prime - 1) + 1 if raw and of_hashes else x % prime  # a hash must never make the product 0
                while len(x) > 1:
                    half = len(x) // 2
                    x = np.append(x[:half] * x[half:2 * half] % prime, x[2 * half:])
                totals[k] = totals[k] * int(x.prod()) % prime
        yield pa.RecordBatch.from_arrays([pa.array([n], pa.int64()) for n in [rows, *totals]], ["rows", *(f"r{k}" for k in range(len(primes)))])
    return run


def product_remainders(df: DataFrame, primes: Sequence[int], of_hashes: bool = False) -> DataFrame:
    """One row with the number of ``rows`` and the remainders ``r0``, ``r1``, ... of the product of the bigint column ``x`` by ``primes``."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    step, schema = _multiplied(primes, of_hashes), ", ".join(["rows long", *(f"r{k} long" for k in range(len(primes)))])
    return df.mapInArrow(step, schema).repartition(1).mapInArrow(step, schema)


def exact_product(df: DataFrame, value: str, most_bits: int = 20_000) -> int:
    """The product of all values of an integer column; nulls are skipped, and without values it is 1.

    Raises an ``OverflowError`` if it has more than ``most_bits`` bits.
    """
    known = df.select(F.col(value).cast("long").alias("x")).filter("x IS NOT NULL")
    size = known.agg(F.coalesce(F.sum(F.log2(F.greatest(F.abs(F.col("x").cast("double")), F.lit(1.0)))), F.lit(0.0)), F.count_if(F.col("x") == 0)).first()
    if size[1]:
        return 0
    if size[0] > most_bits:
        raise OverflowError(f"the product of {value} has about {size[0]:.0f} bits, more than {most_bits}")
    primes = largest_primes(int(size[0] / 30.9) + 2)
    whole, found = 1, 0
    for prime, rest in zip(primes, product_remainders(known, primes).first()[1:]):
        found += whole * ((rest - found) * pow(whole, -1, prime) % prime)
        whole *= prime
    return found if 2 * found < whole else found - whole


def table_fingerprint(df: DataFrame) -> DataFrame:
    """``rows`` and a ``fingerprint`` that is equal for tables with the same rows in any order, however often each occurs."""
    hashed = df.select(F.xxhash64(*[part for c in df.columns for part in (F.col(c), F.col(c).isNull())]).alias("x"))
    found = product_remainders(hashed, largest_primes(FINGERPRINT_PRIMES), of_hashes=True)
    return found.select("rows", F.concat(*[F.lpad(F.lower(F.hex(f"r{k}")), 8, "0") for k in range(FINGERPRINT_PRIMES)]).alias("fingerprint"))
