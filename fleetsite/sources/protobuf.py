"""Decode protobuf feed messages using a caller-supplied message layout."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fleetsite.functions.batches import slice_batch

try:
    from google.protobuf import (
        descriptor,
        descriptor_pb2,
        descriptor_pool,
        json_format,
        message,
        message_factory,
    )
except ImportError:
    descriptor_pb2 = None

# Limit the bytes decoded at a time, since messages are tens of times larger as Python objects.
_SLICE_BYTES = 256 << 10
# For larger messages, limit how many repeated-field entries are held as Python objects at a time.
_SLICE_ENTRIES = 1_000

_PACKAGE = "transit_realtime"
# The vehicle-position subset of the GTFS-Realtime standard: (number, name, type) of each field.
_MESSAGES = {
    "FeedMessage": [(1, "header", "FeedHeader"), (2, "entity", "repeated FeedEntity")],
    "FeedHeader": [
        (1, "gtfs_realtime_version", "string"),
        (2, "incrementality", "Incrementality"),
        (3, "timestamp", "uint64"),
    ],
    "FeedEntity": [
        (1, "id", "string"),
        (2, "is_deleted", "bool"),
        (4, "vehicle", "VehiclePosition"),
    ],
    "VehiclePosition": [
        (1, "trip", "TripDescriptor"),
        (2, "position", "Position"),
        (4, "current_status", "VehicleStopStatus"),
        (5, "timestamp", "uint64"),
        (8, "vehicle", "VehicleDescriptor"),
    ],
    "TripDescriptor": [
        (1, "trip_id", "string"),
        (2, "start_time", "string"),
        (3, "start_date", "string"),
        (5, "route_id", "string"),
        (6, "direction_id", "uint32"),
    ],
    "Position": [
        (1, "latitude", "float"),
        (2, "longitude", "float"),
        (3, "bearing", "float"),
        (5, "speed", "float"),
    ],
    "VehicleDescriptor": [(1, "id", "string"), (2, "label", "string")],
}
# The GTFS-Realtime enums, with values numbered from 0.
_ENUMS = {
    "Incrementality": ["FULL_DATASET", "DIFFERENTIAL"],
    "VehicleStopStatus": ["INCOMING_AT", "STOPPED_AT", "IN_TRANSIT_TO"],
}


def _require_protobuf() -> None:
    if descriptor_pb2 is None:
        raise ImportError("Decoding binary feeds needs the protobuf package")


@dataclass(frozen=True)
class MessageLayout:
    """A descriptor set from ``protoc --include_imports -o`` and a fully qualified message name in it."""

    descriptor_set: bytes
    message_name: str

    def message_class(self) -> type:
        """Build the protobuf class for this message type."""
        _require_protobuf()
        pool = descriptor_pool.DescriptorPool()
        for file_proto in descriptor_pb2.FileDescriptorSet.FromString(
            self.descriptor_set
        ).file:
            pool.Add(file_proto)
        return message_factory.GetMessageClass(
            pool.FindMessageTypeByName(self.message_name)
        )


def vehicle_feed_layout() -> MessageLayout:
    """Build the layout of a GTFS-Realtime vehicle feed, with every field optional."""
    _require_protobuf()
    file_proto = descriptor_pb2.FileDescriptorProto(
        name="vehicle_feed.proto", package=_PACKAGE
    )
    for name, values in _ENUMS.items():
        file_proto.enum_type.add(
            name=name, value=[{"name": v, "number": n} for n, v in enumerate(values)]
        )
    for name, fields in _MESSAGES.items():
        file_proto.message_type.add(
            name=name, field=[_field_descriptor(*field) for field in fields]
        )
    descriptor_set = descriptor_pb2.FileDescriptorSet(
        file=[file_proto]
    ).SerializeToString()
    return MessageLayout(descriptor_set, f"{_PACKAGE}.FeedMessage")


def _field_descriptor(number: int, name: str, declared_type: str) -> dict:
    label, _, field_type = declared_type.rpartition(" ")
    field = {
        "number": number,
        "name": name,
        "label": f"LABEL_{label.upper() or 'OPTIONAL'}",
    }
    if field_type in _MESSAGES or field_type in _ENUMS:
        field["type_name"] = f".{_PACKAGE}.{field_type}"
        field_type = "message" if field_type in _MESSAGES else "enum"
    return {**field, "type": f"TYPE_{field_type.upper()}"}


def message_to_json(payload: Column | str, layout: MessageLayout) -> Column:
    """Decode a binary message to standard protobuf JSON, or null if it is null or undecodable.

    Converting through text gives each 32-bit float its shortest decimal representation. Widening it
    to a double instead would turn 53.3495 into 53.34949874 and move the vehicle to another cell.
    """
    layout.message_class()

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _JsonDecoder(layout.message_class())
        for payloads in _iter_payload_chunks(batches):
            yield pa.array([decoder.decode(raw) for raw in payloads], pa.string())

    # Mark as nondeterministic, or a filter on the result would be pushed down and decode everything twice.
    return decode.asNondeterministic()(payload)


def message_to_struct(
    payload: Column | str, layout: MessageLayout, schema: str
) -> Column:
    """Decode a binary message directly to a struct, skipping the intermediate JSON.

    Equivalent to ``from_json`` on the result of ``message_to_json`` for a ``schema`` with string leaves.
    """
    layout.message_class()
    struct_type = to_arrow_type(StructType.fromDDL(schema))

    @arrow_udf(schema)
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        message_class = layout.message_class()
        extract_fields = _make_field_extractor(
            message_class.DESCRIPTOR, struct_type, _convert_all
        )
        extract_fields_lazily = _make_field_extractor(
            message_class.DESCRIPTOR, struct_type, map
        )

        def decode_to_dict(raw: bytes | None) -> dict | None:
            try:
                return (
                    None
                    if raw is None
                    else extract_fields(message_class.FromString(raw))
                )
            except (message.DecodeError, UnicodeDecodeError):
                return None

        def decode_in_chunks(raw: bytes) -> pa.Array:
            try:
                return _to_arrow_row(
                    extract_fields_lazily(message_class.FromString(raw)), struct_type
                )
            except (message.DecodeError, UnicodeDecodeError):
                return pa.array([None], struct_type)

        for payloads in _iter_payload_chunks(batches):
            is_large = len(payloads[0] or b"") > _SLICE_BYTES
            yield (
                decode_in_chunks(*payloads)
                if is_large
                else pa.array(map(decode_to_dict, payloads), struct_type)
            )

    return decode.asNondeterministic()(payload)


def _iter_payload_chunks(batches: Iterator[pa.Array]) -> Iterator[list[bytes | None]]:
    for batch in batches:
        for payloads in slice_batch(batch, pc.binary_length(batch), _SLICE_BYTES):
            yield payloads.to_pylist()


def _to_arrow_row(record: dict, struct_type: pa.StructType) -> pa.Array:
    """Convert ``record`` to a single-row struct array. Lists given as iterators are converted in chunks."""

    def to_array(value: object, data_type: pa.DataType) -> pa.Array:
        if not isinstance(value, Iterator):
            return pa.array([value], data_type)
        chunks = iter(lambda: list(islice(value, _SLICE_ENTRIES)), [])
        elements = pa.concat_arrays(
            [pa.array(chunk, data_type.value_type) for chunk in chunks]
        )
        return pa.ListArray.from_arrays([0, len(elements)], elements, data_type)

    columns = [to_array(record.get(field.name), field.type) for field in struct_type]
    return pa.StructArray.from_arrays(columns, fields=list(struct_type))


def _make_field_extractor(
    message_descriptor: descriptor.Descriptor,
    struct_type: pa.StructType,
    map_repeated: Callable,
) -> Callable[[message.Message], dict]:
    """Build a function that extracts the ``struct_type`` fields from a message, skipping type mismatches.

    ``map_repeated`` applies a converter to the entries of a top-level repeated field.
    """

    def make_converter(
        field: descriptor.FieldDescriptor, data_type: pa.DataType
    ) -> Callable | None:
        if field.message_type:
            return (
                _make_field_extractor(field.message_type, data_type, _convert_all)
                if pa.types.is_struct(data_type)
                else None
            )
        if not pa.types.is_string(data_type):
            return None
        if field.enum_type:
            return {
                number: value.name
                for number, value in field.enum_type.values_by_number.items()
            }.get
        return {
            field.TYPE_STRING: _decode_utf8,
            field.TYPE_FLOAT: lambda value: str(np.float32(value)),
        }.get(field.type, str)

    specs = {}
    for field in (
        field
        for field in message_descriptor.fields
        if field.json_name in struct_type.names
    ):
        data_type = struct_type.field(field.json_name).type
        if field.is_repeated == pa.types.is_list(data_type):
            if convert := make_converter(
                field, data_type.value_type if field.is_repeated else data_type
            ):
                specs[field.number] = field.json_name, (
                    partial(map_repeated, convert) if field.is_repeated else convert
                )

    def extract_fields(parsed: message.Message) -> dict:
        return {
            spec[0]: spec[1](value)
            for field, value in parsed.ListFields()
            if (spec := specs.get(field.number))
        }

    return extract_fields


def _convert_all(convert: Callable, values: Iterable) -> list:
    return list(map(convert, values))


class _JsonDecoder:
    """Decoder that matches ``json_format`` output at twice the speed by caching each field's converter."""

    def __init__(self, message_class: type) -> None:
        self._parse = message_class.FromString
        self._form_of = cache(self._choose_form)

    def decode(self, payload: bytes | None) -> str | None:
        try:
            return (
                None
                if payload is None
                else json.dumps(self._members(self._parse(payload)))
            )
        except (message.DecodeError, UnicodeDecodeError):
            return None

    def _members(self, parsed: message.Message) -> object:
        record = {}
        for field, value in parsed.ListFields():
            name, convert = self._form_of(field)
            if convert is None:
                return json_format.MessageToDict(parsed)
            record[name] = convert(value)
        return record

    def _choose_form(
        self, field: descriptor.FieldDescriptor
    ) -> tuple[str, Callable | None]:
        """Return a field's JSON name and converter. Types not used in vehicle feeds have no converter."""
        convert = {
            field.TYPE_STRING: _decode_utf8,
            field.TYPE_BOOL: bool,
            field.TYPE_UINT32: int,
            field.TYPE_UINT64: str,
            field.TYPE_FLOAT: _shortest_float,
        }.get(field.type)
        if field.enum_type and field.enum_type.is_closed:
            convert = {
                number: value.name
                for number, value in field.enum_type.values_by_number.items()
            }.get
        nested_type = field.message_type
        if (
            nested_type
            and nested_type.file is field.file
            and not nested_type.GetOptions().map_entry
        ):
            convert = self._members
        if field.is_extension or convert is None:
            return field.json_name, None
        return field.json_name, (
            partial(_convert_all, convert) if field.is_repeated else convert
        )


def _decode_utf8(value: str | bytes) -> str:
    """Return a string field's value. Protobuf gives invalid UTF-8 as bytes, so decoding it rejects the message."""
    return value if isinstance(value, str) else value.decode()


def _shortest_float(value: float) -> float | str:
    return float(str(np.float32(value))) if math.isfinite(value) else json.dumps(value)
