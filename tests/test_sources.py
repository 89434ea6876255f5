import os

import pytest
from pyspark.sql import functions as F

from starload.__main__ import main
from starload.plans.batches import loadable_batches
from starload.plans.landing import pick_next_batch
from starload.plans.loader import Loader
from starload.sources import schemas
from starload.sources.feeds import landing_feeds
from starload.sources.listing import counted_files, list_landing
from starload.sources.warehouse import Warehouse


def write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def make_landing(root: str) -> None:
    # Made-up drops in the raw CSV layout, with a quoted comma, empty fields and a marker file.
    write(f"{root}/2024-01-01/users/part-000.csv",
          "id,name,email,address,city,state,zip,birth_date,created_at\n"
          "1,Ann Lee,ann@mail.example,\"1 Main St, Unit 2\",Springfield,S1,01234,1980-05-06,2020-01-01T00:00:00.000Z\n"
          "2,Bo Ng,,2 Side St,Shelbyville,S2,,,2020-02-01T00:00:00.000Z\n")
    write(f"{root}/2024-01-01/products/part-000.csv",
          "id,created_at,category,price,title,vendor\n"
          "10,2020-01-01T00:00:00.000Z,Tool,79,Widget,\"Acme, Inc\"\n")
    write(f"{root}/2024-01-01/orders/part-000.csv",
          "id,created_at,user_id,product_id,discount,quantity\n"
          "100,2024-01-05T10:00:00.000Z,1,10,,2\n"
          "101,2024-01-06 11:00:00,2,10,0.5,1\n"
          "102,not a date,3,10,ten,x\n")
    write(f"{root}/2024-01-01/orders/_SUCCESS", "")
    write(f"{root}/2024-04-01/products/part-000.csv",
          "id,created_at,category,price,title,vendor\n10,2020-01-01T00:00:00.000Z,Tool,79.0,Widget,\"Acme, Inc\"\n")


def test_csv_landing_reads_declared_types(spark, scratch):
    root = scratch.split(":", 1)[-1] + "/raw/sales"
    make_landing(root)
    feeds = landing_feeds(spark, root)
    users = {r.id: r for r in feeds.users.collect()}
    assert users[1].zip == "01234" and users[1].address == "1 Main St, Unit 2"
    assert users[2].email is None and users[2].zip is None and users[2].batch_id == "2024-01-01"
    products = feeds.products.collect()
    assert sorted((r.batch_id, r.price, r.vendor) for r in products) == [
        ("2024-01-01", "79", "Acme, Inc"), ("2024-04-01", "79.0", "Acme, Inc")
    ]
    orders = feeds.orders.collect()
    assert len(orders) == 3 and all(r.file_path.endswith("/2024-01-01/orders/part-000.csv") for r in orders)
    assert [(f.name, f.dataType) for f in feeds.users.schema] == [(f.name, f.dataType) for f in schemas.USER_FEED]


def test_quoted_line_breaks_stay_in_their_field(spark, scratch):
    root = scratch.split(":", 1)[-1] + "/raw/sales"
    make_landing(root)
    # The user is made up for the test.
    header = ",".join(schemas.USERS_CSV.fieldNames())
    write(os.path.join(root, "2024-01-01", "users", "more.csv"), f'{header}\n77,"Ann\nLee",,,,,,,\n')
    users = landing_feeds(spark, root, ["2024-01-01"], multi_line=True).users
    assert [r.name for r in users.where("id = 77").collect()] == ["Ann\nLee"]


def test_loader_runs_on_a_csv_landing(spark, scratch):
    root = scratch.split(":", 1)[-1] + "/raw/sales"
    make_landing(root)
    feeds = landing_feeds(spark, root)
    assert loadable_batches(feeds) == ["2024-01-01"]
    wh = Warehouse(spark, scratch + "/warehouse")
    results = Loader(wh, feeds).load_all()
    assert [(r.batch_id, r.loaded) for r in results] == [("2024-01-01", True), ("2024-04-01", False)]
    facts = {r.order_id: r for r in wh.facts_of("2024-01-01").collect()}
    assert set(facts) == {100, 101}  # user 3 is unknown
    assert facts[101].date_sk == 20240106 and str(facts[101].discount) == "0.50"


def test_listing_counts_feed_files_only(spark, scratch):
    base = scratch.split(":", 1)[-1]
    make_landing(f"{base}/raw/sales")
    write(f"{base}/raw/sales/README.txt", "notes")
    write(f"{base}/raw/sales/tmp/orders/part-000.csv", "id\n")
    listing = list_landing(spark, base)
    counted = {(r.batch_id, r.feed) for r in counted_files(listing).collect()}
    assert counted == {("2024-01-01", "users"), ("2024-01-01", "products"), ("2024-01-01", "orders"),
                       ("2024-04-01", "products")}
    marks = spark.createDataFrame([], schemas.LOAD_MARKS)
    assert [r.batch_id for r in pick_next_batch(listing, marks).collect()] == ["2024-01-01"]
    assert listing.where(F.col("path") == "raw/sales/README.txt").count() == 1


def test_columns_go_by_each_files_header(spark, scratch):
    root = scratch.split(":", 1)[-1] + "/raw/sales"
    make_landing(root)
    # Made-up drops, one file per feed, with columns in another order and one more.
    write(f"{root}/2024-04-01/orders.csv",
          "quantity,exported_at,id,user_id,product_id,discount,created_at\n"
          '7,now,200,1,10,"0.5",2024-04-05T10:00:00.000Z\n')
    write(f"{root}/2024-04-01/users.csv",
          "zip,name,id,email,address,city,state,birth_date,created_at\n"
          '00501," Ann ""A"" \\ Lee ",1,,"a,b\nc",,,,\n')
    feeds = landing_feeds(spark, root, multi_line=True)
    assert loadable_batches(feeds) == ["2024-01-01", "2024-04-01"]
    later = feeds.for_batch("2024-04-01")
    assert later.orders.first()[:7] == (200, "2024-04-05T10:00:00.000Z", 1, 10, "0.5", "7", "2024-04-01")
    user = later.users.first()
    assert (user.id, user.name, user.address, user.zip, user.email) == (1, ' Ann "A" \\ Lee ', "a,b\nc", "00501", None)
    assert counted_files(list_landing(spark, root.removesuffix("/raw/sales"))).where("batch_id = '2024-04-01'").count() == 3

    wh = Warehouse(spark, scratch + "/warehouse")
    assert [r.loaded for r in Loader(wh, feeds).load_all()] == [True, True]
    assert wh.facts_of("2024-04-01").first().quantity == 7
    write(f"{root}/2024-07-01/orders.csv", "id,created_at,user_id,product_id,quantity\n1,,1,10,1\n")
    with pytest.raises(ValueError, match="no column discount"):
        landing_feeds(spark, root)


def test_csv_stream_never_mixes_columns_up(spark, scratch):
    from starload.streaming.sources import order_file_stream

    root = scratch.split(":", 1)[-1] + "/raw/sales"
    write(f"{root}/2024-01-01/orders/a.csv", "quantity,id,user_id,product_id,discount,created_at\n3,100,1,10,,2024-01-05\n")

    def run():
        stream = order_file_stream(spark, f"{root}/*/orders/", fmt="csv").writeStream.option("checkpointLocation", f"{scratch}/ckpt")
        stream.trigger(availableNow=True).start(f"{scratch}/sink").awaitTermination()

    run()
    assert spark.read.parquet(f"{scratch}/sink").first()[:6] == (100, "2024-01-05", 1, 10, None, "3")
    write(f"{root}/2024-01-01/orders/b.csv", "id,quantity,user_id,product_id,discount,created_at\n3,100,1,10,,2024-01-05\n")
    with pytest.raises(ValueError, match="different headers"):
        run()


def test_submitted_run_loads_what_is_complete(spark, scratch, capsys):
    root = scratch.split(":", 1)[-1]
    make_landing(f"{root}/raw/sales")
    for _ in range(2):  # the second run finds nothing new
        assert main([root, f"{scratch}/warehouse", "--retry-dropped"]) == 0
    assert capsys.readouterr().out == "2024-01-01 loaded\n"
    wh = Warehouse(spark, f"{scratch}/warehouse")
    assert wh.facts_upto(wh.mark()).count() == 2 and wh.retry_queue_at(wh.mark()).count() == 1
