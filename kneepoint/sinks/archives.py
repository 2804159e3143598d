"""Build zip archives of any size in parallel, so the final task only concatenates bytes.

Byte-aligned deflate streams can be concatenated, and CRC-32 checksums can be combined. Each chunk
is therefore compressed in its own partition, and a member's header needs only the checksums and
sizes of its chunks. Running totals of the sizes give the member offsets for the central directory.
"""

import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kneepoint.execution import materialize
from kneepoint.functions.sql import alias_columns, array, struct
from kneepoint.operators import skew
from kneepoint.sinks.files import sanitize_path

_MEMBER_KEYS = ["path", "member"]
_MEMBER_BUCKET = "int(xxhash64(member) & 1023)"

# ZIP format constants: record signatures, the ZIP64 version, the UTF-8 filename flag, the deflate
# method, the DOS date 1980-01-01, and the sentinel for a value stored in a ZIP64 field.
_LOCAL_HEADER = 0x04034B50
_DIRECTORY_ENTRY = 0x02014B50
_LONG_END = 0x06064B50
_LONG_END_LOCATOR = 0x07064B50
_END = 0x06054B50
_VERSION = 45
_UTF8 = 0x800
_DEFLATED = 8
_DATE = 0x21
_SEE_LONG = 0xFFFFFFFF
_LAST_DEFLATE_BLOCK = "X'0300'"

# The CRC-32 generator polynomial and the polynomial 1, both in bit-reversed representation.
_GENERATOR, _ONE = 0xEDB88320, 0x80000000


def build_zip_chunks(chunks: DataFrame) -> DataFrame:
    """Convert the ``member`` file chunks of each ``path`` into the byte chunks of a zip archive."""
    raw_chunks = chunks.selectExpr(
        *_MEMBER_KEYS, "bigint(position) AS position", "binary(content) AS raw"
    )
    added_fields = "name binary, deflated binary, size long, crc long, shift long"
    schema = f"path string, member string, position long, {added_fields}"
    compressed_chunks = materialize(raw_chunks.mapInArrow(_deflate_partition, schema))

    sorted_crcs = "sort_array(collect_list(struct(position, crc, shift)))"
    agg_exprs = {
        "crc": f"aggregate({sorted_crcs}, 0L, (so_far, p) -> {_gf2_multiply_expr('so_far', 'p.shift')} ^ p.crc)",
        "size": "sum(size)",
        "packed_size": f"sum(octet_length(deflated)) + octet_length({_LAST_DEFLATE_BLOCK})",
    }
    members = compressed_chunks.groupBy(*_MEMBER_KEYS, "name").agg(
        *map(expr, alias_columns(agg_exprs))
    )
    members = materialize(members.selectExpr("*", f"{_local_header()} AS header"))
    length_expr = "octet_length(header) + packed_size"
    entries = skew.with_block_window_columns(
        members,
        ["path"],
        ["member"],
        _MEMBER_BUCKET,
        start=skew.before("sum", length_expr),
    )
    entries = entries.selectExpr("*", f"{_central_directory_entry()} AS entry")
    archives = entries.groupBy("path").agg(
        expr("count(*) AS entries"),
        expr(f"sum({length_expr}) AS directory_start"),
        expr("sum(octet_length(entry)) AS directory_size"),
        expr("'' AS member"),
    )

    def chunk_expr(content: str, part: int, step: int = 0, position: str = "0L") -> str:
        sort_key = struct("member", step=str(step), position=position)
        return struct(
            position=struct(part=str(part), lane=_MEMBER_BUCKET, place=sort_key),
            content=content,
        )

    framing_exprs = [
        chunk_expr("header", 0),
        chunk_expr(_LAST_DEFLATE_BLOCK, 0, step=2),
        chunk_expr("entry", 1),
    ]
    return (
        compressed_chunks.selectExpr(
            "path", f"inline(array({chunk_expr('deflated', 0, 1, 'position')}))"
        )
        .union(entries.selectExpr("path", f"inline({array(framing_exprs)})"))
        .union(
            archives.selectExpr(
                "path", f"inline(array({chunk_expr(_end_of_central_directory(), 2)}))"
            )
        )
    )


def _deflate_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        deflated, *metadata = zip(*map(_deflate, batch["raw"].to_pylist()))
        names = [
            sanitize_path(member).encode() for member in batch["member"].to_pylist()
        ]
        added_columns = dict(
            zip(
                ["name", "deflated", "size", "crc", "shift"],
                [names, deflated, *metadata],
            )
        )
        yield pa.record_batch(
            {name: batch[name] for name in [*_MEMBER_KEYS, "position"]} | added_columns
        )


def _deflate(raw: bytes) -> tuple[bytes, int, int, int]:
    """Return a chunk's compressed bytes, raw size, CRC-32 and shift factor for the preceding CRC."""
    compressor = zlib.compressobj(wbits=-zlib.MAX_WBITS)
    zeros = bytes(len(raw))
    shift = zlib.crc32(zeros, _ONE) ^ zlib.crc32(zeros)
    return (
        compressor.compress(raw) + compressor.flush(zlib.Z_SYNC_FLUSH),
        len(raw),
        zlib.crc32(raw),
        shift,
    )


def _gf2_multiply_expr(left: str, right: str) -> str:
    """Build SQL that multiplies two GF(2) polynomials modulo the CRC-32 generator."""
    times_x = f"shiftright(product, 1) ^ ((product & 1) * {_GENERATOR})"
    step = f"({times_x}) ^ (bit_get({left}, degree) * {right})"
    return f"aggregate(sequence(0, 31), 0L, (product, degree) -> {step})"


def _pack_fields(*fields: tuple[int, int | str]) -> str:
    """Build SQL that packs (byte width, value or expression) pairs as little-endian integers."""

    def to_hex(width: int, value: int | str) -> str:
        if isinstance(value, int):
            return f"'{value.to_bytes(width, 'little').hex()}'"
        return f"regexp_replace(reverse(lpad(hex({value}), {2 * width}, '0')), '(.)(.)', '$2$1')"

    return f"unhex(concat({', '.join(to_hex(*field) for field in fields)}))"


def _common_header_fields(long_values: int) -> list[tuple[int, int | str]]:
    """Return the fields shared by a member's local header and its central directory entry."""
    format_fields = [(2, _VERSION), (2, _UTF8), (2, _DEFLATED), (2, 0), (2, _DATE)]
    length_fields = [(2, "octet_length(name)"), (2, 4 + 8 * long_values)]
    return [*format_fields, (4, "crc"), (4, _SEE_LONG), (4, _SEE_LONG), *length_fields]


def _zip64_extra_field(*values: str) -> str:
    return _pack_fields((2, 1), (2, 8 * len(values)), *[(8, value) for value in values])


def _local_header() -> str:
    fixed_header = _pack_fields(
        (4, _LOCAL_HEADER), *_common_header_fields(long_values=2)
    )
    return f"concat({fixed_header}, name, {_zip64_extra_field('size', 'packed_size')})"


def _central_directory_entry() -> str:
    no_comment_or_attributes = (10, 0)
    entry_fields = [
        *_common_header_fields(long_values=3),
        no_comment_or_attributes,
        (4, _SEE_LONG),
    ]
    fixed_header = _pack_fields((4, _DIRECTORY_ENTRY), (2, _VERSION), *entry_fields)
    return f"concat({fixed_header}, name, {_zip64_extra_field('size', 'packed_size', 'start')})"


def _end_of_central_directory() -> str:
    directory_fields = [
        (8, "entries"),
        (8, "entries"),
        (8, "directory_size"),
        (8, "directory_start"),
    ]
    zip64_end_record = [
        (4, _LONG_END),
        (8, 44),
        (2, _VERSION),
        (2, _VERSION),
        (8, 0),
        *directory_fields,
    ]
    zip64_locator = [
        (4, _LONG_END_LOCATOR),
        (4, 0),
        (8, "directory_start + directory_size"),
        (4, 1),
    ]
    end_record = [(4, _END), (4, 0), *[(4, _SEE_LONG)] * 3, (2, 0)]
    return _pack_fields(*zip64_end_record, *zip64_locator, *end_record)
