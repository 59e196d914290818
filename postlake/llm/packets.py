"""Shuffle billions of small integer records as compressed packets instead of individual rows.

A Spark row is several times the size of a hashed n-gram. Each task therefore packs all records for
a bucket into a single row, Spark groups those rows, and the receiving task unpacks them.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import spark_partition_id

from postlake.llm.arrays import lengths_to_bounds, groups
from postlake.llm.batches import to_table
from postlake.schemas import BINARY, INT, LONG, record

PACKET = record(bucket=INT, n_records=LONG, payload=BINARY)

# Maximum number of packets a task emits per batch of records.
FAN_OUT = 4096


@dataclass(frozen=True)
class PacketPartitioner:
    """Partitions records, given as a matrix with one row per field, into numbered buckets.

    With more buckets than ``fan_out``, packets would be tiny, so they are routed to bucket ranges
    that later shuffle stages subdivide. ``small_values`` enables an encoding optimized for fields
    that mostly hold small integers, with the first field in ascending order.
    """

    n_buckets: int
    n_fields: int
    small_values: bool = False
    fan_out: int = FAN_OUT

    def bucket_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map hashes to evenly distributed bucket ids."""
        return hashes % np.uint64(self.n_buckets)

    def pack(self, buckets: np.ndarray, records: np.ndarray) -> pa.Table:
        """Serialize records into packets keyed by destination bucket or bucket range."""
        return self._pack(buckets, records, self._first_span())

    def grouped(self, packets: DataFrame) -> GroupedData:
        """Group packets by bucket. A bucket without records gets an empty packet."""
        span = self._first_span()
        while span > 1:
            packets = self._split(packets, span)
            span //= self.fan_out
        empty_packets = packets.sparkSession.range(0, self.n_buckets, 1, 1).selectExpr(
            "int(id) AS bucket", "0L AS n_records", "X'' AS payload"
        )
        # Packets are dense, so use one bucket per task. Hash partitioning would give some several.
        all_packets = packets.select(*PACKET.names).unionByName(empty_packets)
        return all_packets.repartitionById(self.n_buckets, "bucket").groupBy("bucket")

    def unpack(self, packets: pa.Table) -> np.ndarray:
        """Deserialize the records of one bucket. Record order is not guaranteed."""
        return self._unpack(packets, self.n_fields)

    def _first_span(self) -> int:
        span = 1
        while span * self.fan_out < self.n_buckets:
            span *= self.fan_out
        return span

    def _split(self, packets: DataFrame, span: int) -> DataFrame:
        def split_packets(table: pa.Table) -> pa.Table:
            records = self._unpack(table, self.n_fields + 1)
            return self._pack(records[-1], records[:-1], span // self.fan_out)

        salted_packets = packets.withColumn("lane", spark_partition_id() % span)
        return salted_packets.groupBy("bucket", "lane").applyInArrow(
            split_packets, PACKET
        )

    def _pack(self, buckets: np.ndarray, records: np.ndarray, span: int) -> pa.Table:
        if span > 1:
            records = np.vstack([records, buckets])
            buckets = buckets // np.uint64(span)
        codec = pa.Codec("zstd", compression_level=1)
        bucket_ids, record_counts, payloads = [], [], []
        for bucket_id, indices in groups(buckets):
            bucket_ids.append(bucket_id)
            record_counts.append(len(indices))
            payloads.append(self._encode(records.take(indices, axis=1), codec))
        return to_table(PACKET, bucket_ids, record_counts, payloads)

    def _unpack(self, packets: pa.Table, n_fields: int) -> np.ndarray:
        codec = pa.Codec("zstd")
        bounds = lengths_to_bounds(packets["n_records"].to_numpy())
        records = np.empty((n_fields, bounds[-1]), np.uint64)
        for start, end, payload in zip(bounds, bounds[1:], packets["payload"]):
            if end > start:
                self._decode(payload.as_buffer(), codec, records[:, start:end])
        return records

    def _encode(self, records: np.ndarray, codec: pa.Codec) -> bytes:
        if not self.small_values:
            return codec.compress(records.T.tobytes(), asbytes=True)
        # Delta-encode the first field to shrink it, then split into byte planes to compress better.
        records[0, 1:] = np.diff(records[0])
        n_bytes = max(1, (int(records.max()).bit_length() + 7) // 8)
        planes = [
            (records >> np.uint64(8 * byte)).astype(np.uint8) for byte in range(n_bytes)
        ]
        return bytes([n_bytes]) + codec.compress(b"".join(planes), asbytes=True)

    def _decode(self, payload: pa.Buffer, codec: pa.Codec, records: np.ndarray) -> None:
        if not self.small_values:
            data = codec.decompress(payload, records.nbytes)
            records[:] = np.frombuffer(data, np.uint64).reshape(-1, len(records)).T
            return
        data = codec.decompress(payload[1:], payload[0] * records.size)
        planes = np.frombuffer(data, np.uint8).reshape(-1, *records.shape)
        records[:] = planes[-1]
        for plane in planes[-2::-1]:
            records <<= np.uint64(8)
            records |= plane
        np.cumsum(records[0], out=records[0])
