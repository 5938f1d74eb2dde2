"""Column expressions on arrays of spans: structs with a zero-based `start` and exclusive `stop`."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_CHUNK_SIZE = 256


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`, avoiding per-element evaluation in lambdas."""
    return F.transform(F.array(value), func)[0]


def running_totals(numbers: Column) -> Column:
    """Return the cumulative sums of a non-empty integer array.

    Appending copies the array, so sums are computed in small chunks, each starting from the total
    of the preceding chunks.
    """

    def prefix_sums(initial: Column, values: Column) -> Column:
        return F.aggregate(
            values,
            F.array(initial),
            lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)),
        )

    def split_into_chunks(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(values), F.lit(_CHUNK_SIZE))
        return F.transform(starts, lambda start: F.slice(values, start, _CHUNK_SIZE))

    def accumulate_chunks(chunks: Column) -> Column:
        totals = F.transform(
            chunks, lambda chunk: F.aggregate(chunk, F.lit(0), lambda acc, x: acc + x)
        )
        offsets = F.slice(prefix_sums(F.lit(0), totals), 1, F.size(chunks))
        sums = F.zip_with(
            offsets,
            chunks,
            lambda offset, chunk: F.slice(prefix_sums(offset, chunk), 2, _CHUNK_SIZE),
        )
        return F.flatten(sums)

    return evaluate_once(evaluate_once(numbers, split_into_chunks), accumulate_chunks)


def merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in order.

    Starts and stops are sorted independently. A merged span ends wherever a stop is less than the
    next start.
    """

    def merge_sorted_bounds(bounds: Column) -> Column:
        starts, stops = bounds["starts"], bounds["stops"]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(stops, i - 1))
        )
        merged_stops = F.filter(
            stops, lambda stop, i: F.ifnull(stop < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_stops,
            lambda start, stop: F.struct(start.alias("start"), stop.alias("stop")),
        )

    starts = F.sort_array(spans["start"])
    stops = F.sort_array(spans["stop"])
    return evaluate_once(
        F.struct(starts.alias("starts"), stops.alias("stops")), merge_sorted_bounds
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of disjoint spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.stop - span.start
    )


def split_around_spans(data: Column, spans: Column, width: int = 1) -> Column:
    """Return the bytes before, between and after `merged` spans given in units of `width` bytes."""

    def extract_segments(value: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans["stop"])
        stops = F.concat(spans["start"], F.array((F.length(value) / width).cast("int")))
        return F.zip_with(
            starts,
            stops,
            lambda start, stop: value.substr(start * width + 1, (stop - start) * width),
        )

    return evaluate_once(data, extract_segments)


def remove_spans(data: Column, spans: Column) -> Column:
    """Remove `merged` byte spans from `data` and return the remaining bytes."""
    return F.array_join(split_around_spans(data, spans).cast("array<string>"), "").cast(
        "binary"
    )
