"""Executor-side arc indexing and message passing for one graph shard (see ``shards``).

Two shards store their shared edges in the same order. A signal therefore needs no vertex id: its
position in a message identifies its edge, and it compresses to a few bits. When only some vertices
are active, a message holds just their signals and the delta-encoded positions.
"""

import sys
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from pith.operators.fixpoints import index_vertices

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Columns = dict[str, np.ndarray]
# A boolean mask over arcs or vertices. None selects all of them.
OptionalMask = np.ndarray | None

STATE, SIGNALS, FOR_HUBS, FIRST_FREE_KIND = range(4)


class VertexProgram:
    """Defines how vertices update their integer state from their neighbours' signals.

    The state columns in ``told`` and ``offered`` are sent along every edge. A program must depend
    only on the minimum of each ``offered`` column. An unlisted vertex sends zeros, or nothing if
    ``speakers`` returns a mask. State columns with a leading underscore are not passed on to the
    next program.
    """

    told: Sequence[str] = ()
    offered: Sequence[str] = ()

    def start(self, vertices: pa.Table, state: Columns) -> Columns:
        """Build the initial state from the stored vertices and the previous program's state."""
        raise NotImplementedError

    def step(self, state: Columns, incoming: Columns, number: int) -> int:
        """Update ``state`` from a (taker, weights, signals) row per arc; count changed vertices."""
        raise NotImplementedError

    def is_done(self, n_changed: int) -> bool:
        """Return whether to stop, given the maximum result of the latest ``step`` across shards."""
        return not n_changed

    def speakers(self, state: Columns) -> OptionalMask:
        """Return a mask of the active vertices. No signals are sent or received from the others."""
        return None

    def sends_along(self, arcs: Columns) -> OptionalMask:
        """Return a mask of the arcs that carry outgoing signals, based on their weights."""
        return None

    def hears_along(self, arcs: Columns) -> OptionalMask:
        """Return a mask of the arcs selected by ``sends_along``, as seen from the receiving end."""
        return self.sends_along(arcs)

    def fold(self, arcs: Columns) -> Columns:
        """Pre-aggregate arcs by receiving hub and ``told`` columns."""
        return aggregate_by_key(arcs, ["taker", *self.told], lowest=self.offered)


def where(columns: Columns, mask: np.ndarray) -> Columns:
    """Filter rows by ``mask`` and cast them to int64."""
    indices = np.flatnonzero(mask)
    return {name: values[indices].astype(np.int64) for name, values in columns.items()}


def concat_parts(parts: Sequence[Columns], names: Iterable[str]) -> Columns:
    """Concatenate the named columns across all parts."""
    empty = np.empty(0, np.int8)
    return {
        name: np.concatenate([empty, *(part[name] for part in parts)]) for name in names
    }


def aggregate_by_key(
    columns: Columns, keys: Sequence[str], lowest: Sequence[str] = ()
) -> Columns:
    """Group by ``keys``, taking the minimum of the ``lowest`` columns and summing the rest."""
    aggs = [
        (name, "min" if name in lowest else "sum")
        for name in columns
        if name not in keys
    ]
    aggregated = pa.table(columns).group_by(keys, use_threads=False).aggregate(aggs)
    names = {key: key for key in keys} | {name: f"{name}_{func}" for name, func in aggs}
    return {name: aggregated[column].to_numpy() for name, column in names.items()}


def _filter_arcs(arcs: Columns, mask: OptionalMask) -> Columns:
    return arcs if mask is None or mask.all() else where(arcs, mask)


def _downcast(values: np.ndarray) -> np.ndarray:
    if values.dtype.kind == "f":
        return values
    magnitude = max(int(values.max(initial=0)), -int(values.min(initial=0)) - 1)
    types = (np.int8, np.int16, np.int32, np.int64)
    return values.astype(
        next(t for t in types if magnitude <= np.iinfo(t).max), copy=False
    )


def _to_bytes(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _to_table(body: pa.Scalar) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(body.as_py(), options=options).read_all()


def _pack(columns: Mapping[str, np.ndarray]) -> bytes:
    return _to_bytes(
        pa.table({name: _downcast(values) for name, values in columns.items()})
    )


def _unpack(body: pa.Scalar) -> Columns:
    table = _to_table(body)
    return {name: table[name].to_numpy() for name in table.column_names}


def _read_messages(mail: pa.Table, kind: int) -> list[Columns]:
    indices = np.flatnonzero(mail["kind"].to_numpy() == kind)
    by_sender = indices[np.argsort(mail["sender"].to_numpy()[indices])]
    return [_unpack(mail["body"][i]) for i in by_sender.tolist()]


def _read_state(mail: pa.Table) -> Columns:
    (state,) = _read_messages(mail, STATE) or [{}]
    return {
        name: v.astype(np.promote_types(v.dtype, np.int64)) for name, v in state.items()
    }


def lay_out(
    shard: int,
    vertices: pa.Table,
    arcs: pa.Table,
    scope: Sequence[str],
    weights: Sequence[str],
    adds_up: bool,
) -> pa.Table:
    """Serialize a shard into one row, encoding arc endpoints as vertex positions.

    Hubs are sorted first so they have the same positions in every shard. If ``adds_up`` is set,
    missing vertices and weight totals are filled in from the arcs.
    """
    edge_cols = [*scope, "src", "dst"]
    vertex_pairs = vertices.select([*scope, "id", "id"]).rename_columns(edge_cols)
    arc_pairs = arcs.select([*scope, "id", "neighbour"]).rename_columns(edge_cols)
    vertex_keys, src_idx, dst_idx = index_vertices(
        pa.concat_tables([vertex_pairs, arc_pairs], promote_options="default"), scope
    )
    n_listed = len(vertices)
    vertices = vertices.drop_columns(["shard"])
    owned = src_idx[:n_listed]
    src_idx = src_idx[n_listed:]
    dst_idx = dst_idx[n_listed:]
    if adds_up:
        owned, vertices = _accumulate_vertex_totals(
            vertex_keys, owned, vertices, src_idx, arcs.select(weights)
        )
    vertex_order = np.lexsort([owned, ~vertices["is_hub"].to_numpy()])
    position = np.full(len(vertex_keys), -1)
    peer = arcs["other"].to_numpy()
    position[owned[vertex_order]] = np.arange(len(owned))

    edge_key = np.where(
        shard < peer,
        src_idx * len(vertex_keys) + dst_idx,
        dst_idx * len(vertex_keys) + src_idx,
    )
    arc_order = np.argsort(edge_key)
    arc_order = arc_order[np.argsort(_downcast(peer)[arc_order], kind="stable")]
    remote_idx = arc_order[peer[arc_order] != shard]
    columns = {
        "taker": position[src_idx],
        **{name: arcs[name].to_numpy() for name in weights},
    }
    local = columns | {"giver": position[dst_idx]}
    is_local = (peer == shard) & (local["taker"] >= 0)
    to_hub = local["taker"] < np.count_nonzero(vertices["is_hub"].to_numpy())
    peers, counts = np.unique(peer[remote_idx], return_counts=True)
    row = {
        "shard": shard,
        "vertices": _to_bytes(vertices.take(vertex_order).combine_chunks()),
        "borders": _pack({"other": peers, "count": counts}),
        "remote": _pack({name: values[remote_idx] for name, values in columns.items()}),
        "local": _pack(where(local, is_local & ~to_hub)),
        "to_hubs": _pack(where(local, is_local & to_hub)),
    }
    return pa.Table.from_pylist([row])


def _accumulate_vertex_totals(
    vertex_keys: pa.Table,
    listed_idx: np.ndarray,
    vertices: pa.Table,
    src_idx: np.ndarray,
    weights: pa.Table,
) -> tuple[np.ndarray, pa.Table]:
    """Return the listed vertices and arc sources, as indices into ``vertex_keys`` and as rows.

    Each arc's weights are added to its source's totals, except for hubs, whose totals are already
    complete.
    """
    owned = np.flatnonzero(np.bincount(np.concatenate([listed_idx, src_idx])))
    table = vertex_keys.take(owned)
    is_hub = np.full(len(vertex_keys), False)
    is_hub[listed_idx] = vertices["is_hub"].to_numpy()
    for name in weights.column_names:
        totals = np.zeros(len(vertex_keys), np.int64)
        np.add.at(totals, src_idx, weights[name].to_numpy())
        totals[is_hub] = 0
        totals[listed_idx] += vertices[f"{name}_total"].to_numpy()
        table = table.append_column(f"{name}_total", pa.array(totals[owned]))
    return owned, table.append_column("is_hub", pa.array(is_hub[owned]))


class Shard:
    """A shard's data and messages for one superstep. ``names`` holds all shard ids, ascending.

    An arc's ``taker`` is its receiving endpoint, in this shard. The other endpoint is in another
    shard for ``remote`` arcs, and in this one for ``local`` and ``to_hubs`` arcs.
    """

    def __init__(
        self, name: int, stored: pa.Table, mail: pa.Table, names: Sequence[int]
    ):
        self.name = name
        self.names = names
        self._stored = stored
        self._mail = mail
        self.state = _read_state(mail)
        self.borders = _unpack(stored["borders"][0])
        self.letters: list[tuple[int, int, bytes]] = []

    @cached_property
    def remote(self) -> Columns:
        """The arcs from other shards, grouped by peer shard."""
        return _unpack(self._stored["remote"][0])

    def vertices(self) -> pa.Table:
        """Deserialize the stored vertex table."""
        return _to_table(self._stored["vertices"][0])

    def opened(self, kind: int) -> list[Columns]:
        """Return the received messages of the given kind, sorted by sender."""
        return _read_messages(self._mail, kind)

    def send(self, kind: int, columns: Columns, *recipients: int) -> None:
        """Queue a message for delivery in the next superstep."""
        body = _pack(columns)
        self.letters += [(int(recipient), kind, body) for recipient in recipients]

    def signal(self, told: Sequence[str], mask: OptionalMask = None) -> None:
        """Send the state columns ``told`` along the remote arcs selected by ``mask``."""
        signals = self._signals(told)
        endpoints = self.remote["taker"]
        splits = self.borders["count"].cumsum()
        if mask is not None:
            indices = np.flatnonzero(mask)
            endpoints = endpoints[indices]
            splits = np.searchsorted(indices, splits)
        for peer, sources in zip(self.borders["other"], np.split(endpoints, splits)):
            self.send(
                SIGNALS,
                {name: values[sources] for name, values in signals.items()},
                peer,
            )

    def heard_across(self, told: Sequence[str], mask: OptionalMask = None) -> Columns:
        """Return remote arcs with their signals. ``mask`` must match the arcs the senders used."""
        return _filter_arcs(self.remote, mask) | concat_parts(
            self.opened(SIGNALS), told
        )

    def announce(self, told: Sequence[str], active: np.ndarray) -> None:
        """Send sparse signals from ``active`` vertices, skipping peers with no arcs from them."""
        if not active.any():
            return
        signals = self._signals(told)
        endpoints = self.remote["taker"]
        starts = self._border_starts()
        indices = np.flatnonzero(np.append(active, False).take(endpoints))
        by_peer = np.split(indices, np.searchsorted(indices, starts[1:]))
        for peer, start, positions in zip(self.borders["other"], starts, by_peer):
            if positions.size:
                sources = endpoints[positions]
                updates = {
                    name: values.take(sources) for name, values in signals.items()
                }
                self.send(
                    SIGNALS, updates | {"gap": np.diff(positions, prepend=start)}, peer
                )

    def announced(self, told: Sequence[str]) -> Columns:
        """Return the remote arcs that received signals from ``announce``, with those signals."""
        senders = self._mail["sender"].to_numpy()[
            self._mail["kind"].to_numpy() == SIGNALS
        ]
        starts = self._border_starts()[
            np.searchsorted(self.borders["other"], np.sort(senders))
        ]
        messages = self.opened(SIGNALS)
        for start, message in zip(starts, messages):
            message["place"] = start + message["gap"].cumsum()
        updates = concat_parts(messages, [*told, "place"])
        positions = updates.pop("place")
        return {
            name: values[positions] for name, values in self.remote.items()
        } | updates

    def heard_within(
        self,
        part: str,
        told: Sequence[str],
        arc_filter: Callable[[Columns], OptionalMask] = lambda _: None,
        active: OptionalMask = None,
    ) -> Columns:
        """Return the filtered arcs in ``part`` from ``active`` vertices, with their signals."""
        arcs = _unpack(self._stored[part][0])
        if active is not None:
            arcs = _filter_arcs(arcs, np.append(active, False).take(arcs["giver"]))
        arcs = _filter_arcs(arcs, arc_filter(arcs))
        sources = arcs.pop("giver")
        return arcs | {
            name: values[sources] for name, values in self._signals(told).items()
        }

    def _border_starts(self) -> np.ndarray:
        return self.borders["count"].cumsum() - self.borders["count"]

    def _signals(self, told: Sequence[str]) -> Columns:
        """Return the ``told`` columns with a trailing zero for unlisted vertices (position -1)."""
        return {name: _downcast(np.append(self.state[name], 0)) for name in told}


# Updates a shard's state and queues its messages. May return the number of changed vertices.
Step = Callable[[Shard], int | None]


def exchange(
    name: int, stored: pa.Table, mail: pa.Table, step: Step, names: Sequence[int]
) -> pa.Table:
    """Run one superstep on a shard and return the messages for the next."""
    if not len(stored):
        return _build_message_table(name, [])
    shard = Shard(name, stored, mail, names)
    n_changed = step(shard) or 0
    shard.send(STATE, shard.state, name)
    return _build_message_table(name, shard.letters, n_changed)


def _build_message_table(
    sender: int, messages: Sequence[tuple[int, int, bytes]], n_changed: int = 0
) -> pa.Table:
    rows = [
        (dst, sender, kind, n_changed * (kind == STATE), body)
        for dst, kind, body in messages
    ]
    fields = dict.fromkeys(["shard", "sender", "kind", "unrest"], pa.int64())
    fields["body"] = pa.binary()
    return pa.Table.from_pylist(
        [dict(zip(fields, row)) for row in rows], pa.schema(fields)
    )


def follow(shard: Shard, rule: VertexProgram, number: int) -> int:
    """Run superstep ``number`` of a vertex program. Superstep 0 initializes the state."""
    signal_cols = [*rule.told, *rule.offered]
    n_changed = 0
    if number:
        active = rule.speakers(shard.state)
        if active is None:
            remote = shard.heard_across(signal_cols, rule.hears_along(shard.remote))
        else:
            remote = shard.announced(signal_cols)
            remote = _filter_arcs(remote, rule.hears_along(remote))
        local = shard.heard_within("local", signal_cols, rule.hears_along, active)
        incoming = concat_parts([remote, local, *shard.opened(FOR_HUBS)], local)
        n_changed = rule.step(
            shard.state, _filter_arcs(incoming, incoming["taker"] >= 0), number
        )
    else:
        prior_state = {
            name: values
            for name, values in shard.state.items()
            if not name.startswith("_")
        }
        shard.state = rule.start(shard.vertices(), prior_state)
    active = rule.speakers(shard.state)
    if active is None:
        shard.signal(signal_cols, rule.sends_along(shard.remote))
    else:
        shard.announce(signal_cols, active)
    to_hubs = shard.heard_within("to_hubs", signal_cols, rule.hears_along, active)
    if to_hubs["taker"].size:
        shard.send(FOR_HUBS, rule.fold(to_hubs), *shard.names)
    return n_changed


def take_in(name: int, stored: pa.Table, values: pa.Table) -> pa.Table:
    """Build the message that loads (shard, id, ...) rows as a shard's state."""
    if not len(stored):
        return _build_message_table(name, [])
    indices = pc.index_in(
        _to_table(stored["vertices"][0])["id"], values["id"].combine_chunks()
    )
    state = values.drop_columns(["shard", "id"]).take(indices)
    columns = {
        column: state[column].fill_null(0).to_numpy() for column in state.column_names
    }
    return _build_message_table(name, [(name, STATE, _pack(columns))])


def _select_owned_borders(shard: Shard) -> np.ndarray:
    """Return a mask of the remote arcs that this shard counts.

    Only one shard in each pair counts their shared edges. Each does so for about half its peers.
    """
    rank = shard.names.index(shard.name)
    peer_ranks = np.searchsorted(shard.names, shard.borders["other"])
    return np.repeat(
        (rank < peer_ranks) == ((rank + peer_ranks) % 2 == 0), shard.borders["count"]
    )


def tell_tallier(shard: Shard, told: Sequence[str]) -> None:
    """Send the ``told`` columns to the shard that counts each edge. Runs just before ``tally``."""
    shard.signal(told, ~_select_owned_borders(shard))


def tally(
    name: int,
    stored: pa.Table,
    mail: pa.Table,
    told: Sequence[str],
    names: Sequence[int],
    schema: pa.Schema,
) -> pa.Table:
    """Compute a shard's partial endpoint counts, grouped by both endpoints' ``told`` columns."""
    if not len(stored):
        return schema.empty_table()
    shard = Shard(name, stored, mail, names)
    remote = shard.heard_across(told, _select_owned_borders(shard))
    remote["weight"] = 2 * remote["weight"].astype(np.int64)
    local_parts = [shard.heard_within(part, told) for part in ("local", "to_hubs")]
    arcs = concat_parts([remote, *local_parts], remote)
    keys = {f"src_{column}": shard.state[column][arcs["taker"]] for column in told}
    keys |= {f"dst_{column}": arcs[column] for column in told}
    return pa.table(
        aggregate_by_key(keys | {"n_ends": arcs["weight"]}, list(keys))
    ).cast(schema)


def read_out(
    shard: int, stored: pa.Table, mail: pa.Table, schema: pa.Schema, hubs_from: int
) -> pa.Table:
    """Return the shard's vertices with their state. Only shard ``hubs_from`` includes the hubs."""
    if not len(stored):
        return schema.empty_table()
    vertices = _to_table(stored["vertices"][0])
    state = _read_state(mail)
    state_fields = [field for field in schema if field.name in state]
    updated = {
        field.name: pa.array(state[field.name]).cast(
            field.type, safe=field.type != pa.float64()
        )
        for field in state_fields
    }
    table = pa.table(
        {n: updated[n] if n in updated else vertices[n] for n in schema.names}
    )
    return (
        table
        if shard == hubs_from
        else table.slice(vertices["is_hub"].to_numpy().sum())
    )
