"""Carts: cart views and one engine that applies cart command logs to the stored carts.

Commands of one user apply in seq order, but most of their effects are local to
one (user, product) line, so the engine works on line events:

* add k: the line grows by k (created if absent); accepted when the product
  exists and k fits the stock (only the increment is checked).
* set v: the line takes v if it exists; v = 0 removes it.
* remove: the line is deleted if it exists.
* sync item q: the line becomes min(current + q, stock), created if absent,
  when the product exists with stock > 0; a later duplicate item in one request
  wins, since the current quantity is read once per request.
* clear: every line of the user is deleted.
* checkout: likewise, if the cart holds an existing product; otherwise it is rejected
  and changes nothing.

After a checkout no line of an existing product is left: an accepted one takes them all,
and a rejected one found none.  So clears and checkouts cut each user's history into
epochs, whether a checkout is accepted or not, and each line's epoch can be worked out
alone.  Every event maps a line's quantity x to min(x + a, b): an add has no b, a set or
a removal an a beyond every b.  The composition has the closed form
min(x0 + sum(a), min_j(b_j + sum of a after j)), so one running sum gives the quantity at
the end of an epoch: what a checkout orders, or what stays in the cart.  Only lines of
missing products outlive a rejected checkout; they can be removed, but not changed.

Running values are computed per user and per line.  Users so busy that one would fill a task
of its own are counted apart from the others, in blocks of seq.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.functions.numbers import form_number
from vitrina.functions.positions import block_positions, block_running, block_width, running_value
from vitrina.operators.orders import hour_block, primary_images
from vitrina.operators.quality import cart_command_checks, kept_item
from vitrina.session import materialize

LINE_OPS = ("add", "set", "remove")
USER_OPS = ("clear", "checkout")
ALL_OPS = (*LINE_OPS, *USER_OPS, "sync")
#: About how many events of one user or line a window task takes; busier ones are counted in blocks of seq.
LINE_BLOCK = 50_000
#: More than any quantity: added by events after which a line's quantity no longer depends on what it was.
FILLED = 1 << 36


def cart_lines(carts: DataFrame, products: DataFrame, images: DataFrame) -> DataFrame:
    """Stored lines of existing products with name, current price, stock and primary image, newest first."""
    prods = products.select(
        F.col("id").alias("product_id"), "brand", "model", "price", "stock_quantity", "category", "color", "memory"
    )
    lines = carts.join(prods, "product_id").join(primary_images(images), "product_id", "left")
    ranked = block_positions(
        lines.withColumn("id", F.col("product_id")),
        ["user_id"],
        [F.col("created_at").desc(), F.col("product_id").desc()],
        hour_block(),
        descending=True,
    )
    return ranked.select(
        "user_id", "position", "product_id", "quantity",
        F.concat(F.col("brand"), F.lit(" "), F.col("model")).alias("name"),
        "brand", "model", "price", "stock_quantity", "category", "color", "memory",
        F.col("created_at").alias("added_at"), "image",
    )


def cart_value_preview(carts: DataFrame, products: DataFrame) -> DataFrame:
    """Per user with stored lines: orderable lines, units and exact value at current prices, and missing lines."""
    prods = products.select(F.col("id").alias("product_id"), "price", F.lit(True).alias("exists"))
    j = carts.join(prods, "product_id", "left")
    orderable = (F.col("quantity") > 0) & F.col("exists").isNotNull()
    return j.groupBy("user_id").agg(
        F.count_if(orderable).cast("bigint").alias("line_count"),
        F.coalesce(F.sum(F.when(orderable, F.col("quantity"))), F.lit(0)).cast("bigint").alias("total_quantity"),
        F.coalesce(F.sum(F.when(orderable, F.col("price") * F.col("quantity"))), F.lit(0))
        .cast("decimal(18,2)").alias("total_value"),
        F.count_if(F.col("exists").isNull()).cast("bigint").alias("missing_lines"),
    )


def commands_of(events: DataFrame, ops: tuple[str, ...]) -> DataFrame:
    """Checked commands (one per seq) of the given kinds.

    Copies of a seq are identical rows, so the kinds are selected before the
    copies are dropped and only those commands are shuffled and parsed.
    """
    return cart_command_checks(events.filter(F.col("op").isin(*ops)))


def _written(df: DataFrame, label: str) -> DataFrame:
    """``materialize`` for rows as many as the log's: long numbers and times take about a quarter less room this way."""
    return materialize(df, label, "zstd")


def _stock(products: DataFrame) -> DataFrame:
    return products.select(F.col("id").alias("product_id"), F.col("stock_quantity").alias("stock"), F.lit(True).alias("p_exists"))


def line_events(cmds: DataFrame, products: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Per-line events of add, set, remove and sync commands, with their stateless checks.

    ``stored`` are the events of ``_stored_lines``, which look up their products together with these.

    Columns: user_id, product_id, seq, ts, kind, qty, cap (the stock), known (the product
    exists), reason (stateless rejection).  These rows are shuffled, so they hold nothing
    that follows from other columns.
    """
    single = cmds.filter(F.col("op").isin(*LINE_OPS) & F.col("product_id").isNotNull() & (F.col("product_id") >= 1))
    single = single.select("user_id", "product_id", "seq", "ts", F.col("op").alias("kind"), "qty", "reason")
    items = (
        cmds.filter((F.col("op") == "sync") & F.col("valid") & F.col("items").isNotNull())
        .select("user_id", "seq", "ts", F.posexplode("items").alias("pos", "item"))
        .filter(kept_item(F.col("item")))
        .select("user_id", "seq", "ts", "pos", F.col("item.product_id").alias("product_id"),
                form_number(F.col("item.quantity")).alias("q"))
    )
    last_item = items.groupBy("user_id", "seq", "product_id").agg(
        F.first("ts").alias("ts"), F.max_by("q", "pos").cast("int").alias("qty")
    )
    syncs = last_item.select(
        "user_id", "product_id", "seq", "ts", F.lit("sync").alias("kind"), "qty", F.lit(None).cast("string").alias("reason"),
    )
    ev, touched = single.unionByName(syncs), []
    if stored is not None:
        ev, touched = ev.unionByName(stored, allowMissingColumns=True), ["touched"]
    ev = ev.join(_stock(products), "product_id", "left")
    exists = F.col("p_exists").isNotNull()
    kind, qty = F.col("kind"), F.col("qty")
    stateless = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when((kind == "add") & ~exists, "product_not_found")
        .when((kind == "add") & (qty > F.col("stock")), "insufficient_stock")
        .when((kind == "set") & (qty > 0) & ~exists, "product_not_found")
        .when((kind == "set") & (qty > 0) & (qty > F.col("stock")), "insufficient_stock")
    )
    return ev.select(
        "user_id", "product_id", "seq", "ts", *touched, "kind", "qty", F.col("stock").alias("cap"), exists.alias("known"), stateless.alias("reason")
    )


def _stored_lines(carts: DataFrame) -> DataFrame:
    """Stored lines as events before all commands; only they were touched at another time than ``ts``."""
    return carts.select(
        "user_id", "product_id", F.lit(-1).cast("bigint").alias("seq"), F.col("created_at").alias("ts"), F.col("updated_at").alias("touched"),
        F.lit("stored").alias("kind"), F.col("quantity").alias("qty"), F.lit(None).cast("string").alias("reason"),
    )


class Replay(NamedTuple):
    """What a replayed command log leaves: the next carts, a verdict per command, and the lines of every accepted checkout.

    ``endings`` has the verdicts of clears and checkouts alone, for which no other command is looked at.
    """

    carts: DataFrame
    verdicts: DataFrame
    order_lines: DataFrame
    endings: DataFrame


def apply_commands(carts: DataFrame, products: DataFrame, cmds: DataFrame,
                   line_block: int = LINE_BLOCK) -> tuple[DataFrame, DataFrame]:
    """Apply checked commands to stored carts; return (next carts, verdict per command), as ``replay`` does."""
    done = replay(carts, products, cmds, line_block)
    return done.carts, done.verdicts


def _counted_events(carts: DataFrame, products: DataFrame, cmds: DataFrame, of_user: int = 1, line_block: int = LINE_BLOCK) -> DataFrame:
    """All events of some users' commands and stored lines, with their epoch and what is known of the line at each.

    Adds to the events: mark (1 for clears and checkouts), epoch, boundary (leaves no line),
    creator (leaves a line), exists_before, set_ok, and amount, cap and upto for the quantity.
    ``of_user`` is the number of blocks that the busiest user's events are counted in.
    """
    kind, seq, line = F.col("kind"), F.col("seq"), ["user_id", "product_id", "epoch"]
    marks = cmds.filter(F.col("op").isin(*USER_OPS)).select(
        "user_id", F.lit(0).cast("bigint").alias("product_id"), "seq", "ts", F.col("op").alias("kind"), F.lit(1).alias("mark")
    )
    events = line_events(cmds, products, _stored_lines(carts)).withColumn("mark", F.lit(0))
    events = events.unionByName(marks, allowMissingColumns=True)
    if of_user > 1:
        events = _written(events, "busy_events")

    def running(df: DataFrame, by: list[str], value: Column, how: str, name: str, include: bool, blocks: int) -> DataFrame:
        if blocks == 1:
            return running_value(df, by, [seq, F.col("mark")], value, how, name, include)
        block = F.floor(seq / F.lit(block_width(cmds, "seq", blocks))).cast("bigint")
        df = df if by == ["user_id"] else _written(df, f"cart_{name}")
        return block_running(df, by, [seq, F.col("mark")], block, value, how, name, include)

    of_line = 1
    if of_user > 1:
        # Clears and checkouts close epochs and belong to no line.
        busiest = events.filter("mark = 0").groupBy("user_id", "product_id").count().agg(F.max("count")).first()[0]
        of_line = (busiest or 0) // line_block + 1
    events = running(events, ["user_id"], F.col("mark"), "sum", "epoch", False, of_user)
    # What an event does follows from its few columns, so it is worked out anew after each shuffle.
    checked, qty = F.col("reason").isNull(), F.col("qty")
    boundary = checked & ((kind == "remove") | ((kind == "set") & (qty == 0)))
    synced = F.coalesce((kind == "sync") & F.col("known") & (F.col("cap") > 0), F.lit(False))
    creator = (kind == "stored") | ((kind == "add") & checked) | synced
    # The last event that made or removed the line tells whether it exists: odd if made.
    change = F.when(boundary, seq * 2).when(creator, seq * 2 + 1)
    events = running(events, line, change, "max", "changed", False, of_line)
    exists = F.coalesce(F.pmod("changed", F.lit(2)) == 1, F.lit(False))
    set_ok = F.coalesce((kind == "set") & checked & (qty > 0) & exists, F.lit(False))
    # Each event maps the quantity x to min(x + amount, cap); those that don't depend on x add more than any cap.
    amount = F.when(boundary | set_ok, F.lit(FILLED)).when(creator, F.coalesce(qty, F.lit(0)).cast("bigint")).otherwise(0)
    events = running(events, line, amount, "sum", "upto", True, of_line)
    return events.withColumns({
        "boundary": boundary, "creator": creator, "exists_before": exists, "set_ok": set_ok, "amount": amount,
        "cap": F.when(boundary, 0).when(set_ok, qty).when(synced, F.col("cap")),
    }).drop("changed")


def replay(carts: DataFrame, products: DataFrame, cmds: DataFrame, line_block: int = LINE_BLOCK) -> Replay:
    """Apply checked commands to stored carts, each user's in seq order.

    ``carts``: user_id, product_id, quantity, created_at, updated_at (lines with
    quantity > 0).  ``verdicts``: seq, user_id, product_id, op, accepted, reason.
    ``order_lines``: seq, ts, user_id, product_id, quantity of what each accepted checkout takes.

    The commands and their line events feed several branches, so each is written once
    below the shared checkpoint folder and read back.
    """
    cmds = _written(cmds, "cart_commands")
    kind, seq, line = F.col("kind"), F.col("seq"), ["user_id", "product_id", "epoch"]
    # A busy user's events are few beside those of all others, so only they pay for being counted in blocks.
    busy = _written(cmds.groupBy("user_id").count().filter(F.col("count") >= line_block), "busy_users")
    most = busy.agg(F.max("count")).first()[0]
    if most is None:
        events = _counted_events(carts, products, cmds)
    else:
        users = F.broadcast(busy.select("user_id"))
        quiet, apart = ([df.join(users, "user_id", how) for df in (carts, cmds)] for how in ("left_anti", "left_semi"))
        busy_cmds = _written(apart[1], "busy_commands")
        events = _counted_events(quiet[0], products, quiet[1]).unionByName(
            _counted_events(apart[0], products, busy_cmds, most // line_block + 1, line_block)
        )
    events = _written(events, "cart_line_events")

    of_known = (F.col("mark") == 0) & F.col("known")
    known = events.filter(of_known)
    # Clears, checkouts and lines of missing products are few, and several branches need them without the others.
    few = _written(events.filter(~of_known), "cart_few_events")
    marks, gone = few.filter("mark = 1"), few.filter("mark = 0")

    touched = F.col("creator") | F.col("set_ok")
    total = F.sum("amount")
    states = known.groupBy(*line).agg(
        F.least(total, total + F.min(F.col("cap") - F.col("upto"))).cast("int").alias("quantity"),
        F.max_by("ts", F.when(F.col("creator") & ~F.col("exists_before"), seq)).alias("created_at"),
        F.max_by(F.coalesce("touched", "ts"), F.when(touched, seq)).alias("updated_at"),
    ).filter("quantity > 0")
    # A checkout takes the lines of the epoch that it ends, and a clear drops them; those of the last epoch stay.
    ended = marks.select("user_id", "epoch", F.struct("seq", "ts", "kind").alias("ended_by"))
    states = _written(states.join(ended, ["user_id", "epoch"], "left"), "cart_states")
    taken = states.filter("ended_by.kind = 'checkout'")
    order_lines = taken.select("ended_by.seq", "ended_by.ts", "user_id", "product_id", "quantity")

    # A checkout is accepted if it finds an existing product in the cart.
    filled = taken.select("ended_by.seq").distinct().withColumn("filled", F.lit(True))
    ends = marks.select("user_id", "seq", "kind").join(filled, "seq", "left")
    ends = _written(ends.withColumn("accepted", (kind == "clear") | F.col("filled").isNotNull()), "cart_ends")

    # Stored lines of missing products stay until they are removed or the cart is emptied; a rejected checkout leaves them.
    emptied = ends.filter("accepted").groupBy("user_id").agg(F.min("seq").alias("emptied"))
    orphans = gone.groupBy("user_id", "product_id").agg(
        F.max(F.when(kind == "stored", F.struct("qty", "ts", "touched"))).alias("stored"), F.min(F.when(F.col("boundary"), seq)).alias("removed")
    ).filter("stored is not null").join(emptied, "user_id", "left")
    orphans = _written(orphans, "cart_orphans")
    removals = gone.filter("kind <> 'stored'").join(orphans, ["user_id", "product_id"], "left")
    in_time = (seq == F.col("removed")) & (F.col("emptied").isNull() | (seq < F.col("emptied")))

    def verdict(df: DataFrame, op: str, reason: Column) -> DataFrame:
        judged = df.select("seq", "user_id", "product_id", F.col(op).alias("op"), reason.alias("reason"))
        return judged.withColumn("accepted", F.col("reason").isNull())

    absent = kind.isin("set", "remove")
    single = F.col("op").isin(*LINE_OPS) & F.coalesce(F.col("product_id") >= 1, F.lit(False))
    endings = verdict(ends.withColumn("product_id", F.lit(None).cast("bigint")), "kind", F.when(~F.col("accepted"), "empty_cart"))
    verdicts = (
        verdict(known.filter(kind.isin(*LINE_OPS)), "kind", F.when(F.col("reason").isNotNull(), F.col("reason")).when(absent & ~F.col("exists_before"), "not_in_cart"))
        .union(verdict(removals.filter(kind.isin(*LINE_OPS)), "kind",
                       F.when(F.col("reason").isNotNull(), F.col("reason")).when(absent & ~F.coalesce(in_time, F.lit(False)), "not_in_cart")))
        .union(endings)
        .union(verdict(cmds.filter(~single & ~F.col("op").isin(*USER_OPS)), "op", F.when(~F.col("valid"), F.col("reason"))))
    )

    # No clear or checkout is found for a missing user, whose lines count up to the first of them.
    final = states.filter("ended_by is null and (user_id is not null or epoch = 0)")
    left = orphans.filter("removed is null and emptied is null and stored.qty > 0")
    next_carts = final.select("user_id", "product_id", "quantity", "created_at", "updated_at").union(
        left.select("user_id", "product_id", "stored.qty", "stored.ts", "stored.touched")
    )
    return Replay(next_carts, verdicts, order_lines, endings)


def checkout_requests(events: DataFrame, carts: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Checkout requests against the stored carts alone: (order lines, accepted requests, rejected requests).

    Orderable lines have quantity > 0 and an existing product.  A user's first
    request takes all of them at current prices and empties the whole cart; any
    request that finds nothing orderable is rejected with ``empty_cart``.
    """
    reqs = commands_of(events, ("checkout",)).select("seq", "user_id", "ts")
    prices = products.select(F.col("id").alias("product_id"), "price")
    lines = carts.filter(F.col("quantity") > 0).join(prices, "product_id")
    buyers = lines.groupBy("user_id").agg(F.lit(True).alias("has_lines"))
    firsts = reqs.groupBy("user_id").agg(F.min("seq").alias("first_seq"))
    decided = reqs.join(firsts, "user_id").join(buyers, "user_id", "left").withColumn(
        "ok", F.coalesce(F.col("has_lines"), F.lit(False)) & (F.col("seq") == F.col("first_seq"))
    )
    accepted = decided.filter("ok").select("seq", "user_id", "ts")
    order_lines = accepted.join(lines, "user_id").select("seq", "user_id", "product_id", "price", "quantity", "ts")
    rejected = decided.filter(~F.col("ok")).select("seq", "user_id", "ts", F.lit("empty_cart").alias("reason"))
    return order_lines, accepted, rejected


def priced(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines at the products' current prices."""
    prices = products.select(F.col("id").alias("product_id"), "price")
    return order_lines.join(prices, "product_id").select("seq", "user_id", "product_id", "price", "quantity", "ts")


def order_totals(lines: DataFrame) -> DataFrame:
    """One row per order: seq, user_id, exact total, line count, units and time of the checkout."""
    return lines.groupBy("seq", "user_id").agg(
        F.sum(F.col("price") * F.col("quantity")).cast("decimal(18,2)").alias("total_price"),
        F.count(F.lit(1)).alias("line_count"), F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.first("ts").alias("created_at"),
    )


def checkout_answers(verdicts: DataFrame, orders: DataFrame) -> DataFrame:
    """The answer to every checkout: its verdict and, if accepted, the totals of its order."""
    totals = orders.select("seq", "total_price", "line_count", "total_quantity", "created_at")
    return verdicts.filter("op = 'checkout'").select("seq", "user_id", "accepted", "reason").join(totals, "seq", "left")


def _empty_products(like: DataFrame) -> DataFrame:
    from vitrina import schemas

    return like.sparkSession.createDataFrame([], schemas.PRODUCTS)


def add_to_carts(carts: DataFrame, products: DataFrame, commands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply every add command (raw cart_events rows) at once: (next carts, verdict per command)."""
    return apply_commands(carts, products, commands_of(commands, ("add",)))


def set_cart_quantities(carts: DataFrame, products: DataFrame, commands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply set-quantity commands per line in seq order; zero removes a line, a set never creates one."""
    return apply_commands(carts, products, commands_of(commands, ("set",)))


def remove_cart_lines(carts: DataFrame, commands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete the lines named by remove commands; an absent line is rejected."""
    return apply_commands(carts, _empty_products(carts), commands_of(commands, ("remove",)))


def clear_carts(carts: DataFrame, commands: DataFrame) -> DataFrame:
    """Stored lines of the users who sent no clear command (a clear always succeeds)."""
    clearing = commands.filter(F.col("op") == "clear").select("user_id")
    return carts.join(clearing, "user_id", "left_anti")


def merge_guest_carts(carts: DataFrame, products: DataFrame, guest_carts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge guest carts (sync commands with ``items``) into stored carts, capped at stock."""
    return apply_commands(carts, products, commands_of(guest_carts, ("sync",)))


def replay_cart_log(carts: DataFrame, products: DataFrame, events: DataFrame,
                    kinds: tuple[str, ...] = ("add", "set", "remove", "clear", "checkout")) -> tuple[DataFrame, DataFrame]:
    """Replay a mixed command log per user in seq order: (final carts, verdict per command).

    Add ``"sync"`` to ``kinds`` to merge guest carts at their place in the log.
    """
    return apply_commands(carts, products, commands_of(events, kinds))


def checkout(carts: DataFrame, products: DataFrame, requests: DataFrame) -> dict[str, DataFrame]:
    """Checkout requests (cart_events rows with op 'checkout') against the stored carts.

    Returns ``lines`` (order lines at current prices), ``orders`` (one per accepted
    request with its total), ``rejected`` (``empty_cart``) and ``carts`` (emptied).
    """
    lines, accepted, rejected = checkout_requests(requests, carts, products)
    orders = order_totals(lines)
    emptied = carts.join(accepted.select("user_id"), "user_id", "left_anti")
    return {"lines": lines, "orders": orders, "rejected": rejected, "carts": emptied}
