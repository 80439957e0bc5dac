"""Frame-of-reference bit packing for integer arrays.

Spark's shuffle compression handles repeated values, but cannot drop the unused bits of distinct
ids. A *packed* array is a struct of its minimum (``lowest``), its ``size``, and 64-bit ``words``
that store each value's delta from the minimum in ``width`` bits. Values support random access.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BITS = 64


def pack_numbers(numbers: Column) -> Column:
    """Bit-pack non-null integers whose range is below 2^63. Return null for an empty array."""

    def build_frame(values: Column) -> Column:
        min_value = F.array_min(values)
        width = F.length(F.bin(F.array_max(values) - min_value))
        return F.struct(
            min_value.alias("lowest"), width.alias("width"), values.alias("values")
        )

    def pack_frame(frame: Column) -> Column:
        min_value = frame["lowest"]
        width = frame["width"]
        size = F.size(frame["values"])

        def build_word(word_index: Column) -> Column:
            def merge_value(acc: Column, index: Column) -> Column:
                delta = F.get(frame["values"], index) - min_value
                shift = index * width - word_index * WORD_BITS
                shifted = F.when(shift >= 0, _shift_left(delta, shift)).otherwise(
                    _shift_right_unsigned(delta, -shift)
                )
                return acc.bitwiseOR(shifted)

            first, last = (
                ((word_index * WORD_BITS + bit) / width).cast("int")
                for bit in (0, WORD_BITS - 1)
            )
            indices = F.sequence(first, F.least(last, size - 1))
            return F.aggregate(indices, F.lit(0).cast("bigint"), merge_value)

        words = F.transform(
            F.sequence(F.lit(0), _word_index(size * width - 1)), build_word
        )
        return F.when(size > 0, _packed_struct(min_value, width, size, words))

    # Wrap the input in a single-element array so that it and its frame are evaluated only once.
    return F.transform(
        F.transform(F.array(numbers.cast("array<bigint>")), build_frame), pack_frame
    )[0]


def packed_size(packed: Column) -> Column:
    """Return the number of values in a packed array, or 0 if it is null."""
    return F.coalesce(packed["size"], F.lit(0))


def get_packed_number(packed: Column, index: Column) -> Column:
    """Return the value at the zero-based ``index``, which must be less than the array size."""
    start_bit = index * packed["width"]
    word_index = _word_index(start_bit)
    shift = start_bit % WORD_BITS
    next_word = F.coalesce(F.get(packed["words"], word_index + 1), F.lit(0))
    # Shift in two steps, because a single shift by the full word size is a no-op.
    high_bits = _shift_left(F.shiftleft(next_word, 1), WORD_BITS - 1 - shift)
    bits = _shift_right_unsigned(F.get(packed["words"], word_index), shift).bitwiseOR(
        high_bits
    )
    return packed["lowest"] + _low_bits(bits, packed["width"])


def take_packed_numbers(packed: Column, count: Column) -> Column:
    """Return the first ``count`` values as a packed array. ``count`` must not exceed the size."""
    end_bit = count * packed["width"]
    full_words = F.slice(packed["words"], 1, _word_index(end_bit))
    partial_word = _low_bits(
        F.get(packed["words"], _word_index(end_bit)), end_bit % WORD_BITS
    )
    words = F.concat(full_words, F.array(partial_word))
    return F.when(
        count > 0, _packed_struct(packed["lowest"], packed["width"], count, words)
    )


def _packed_struct(*fields: Column) -> Column:
    names = "lowest", "width", "size", "words"
    return F.struct(*[field.alias(name) for field, name in zip(fields, names)])


def _word_index(bit_offset: Column) -> Column:
    return F.shiftright(bit_offset, WORD_BITS.bit_length() - 1)


def _low_bits(bits: Column, num_bits: Column) -> Column:
    return bits.bitwiseAND(
        F.bitwise_not(_shift_left(F.lit(-1).cast("bigint"), num_bits))
    )


def _shift_left(bits: Column, num_bits: Column) -> Column:
    return F.call_function("shiftleft", bits, num_bits)


def _shift_right_unsigned(bits: Column, num_bits: Column) -> Column:
    return F.call_function("shiftrightunsigned", bits, num_bits)
