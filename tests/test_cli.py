"""The command-line entry runs a job end to end."""

from __future__ import annotations

from dimlake.__main__ import main
from dimlake.plans import lake


def test_backfill_plays_command(spark, tiny, scratch, capsys):
    assert main(["backfill-plays", "--tables", tiny, "--target", scratch, "--first", "2018-01", "--last", "2018-03"]) == 0
    months = {r["load_month"] for r in lake.read_play_backfill(spark, scratch).select("load_month").collect()}
    assert months <= {1, 2, 3} and months
    assert "load_month" in capsys.readouterr().out


def test_trip_commands_chain(spark, scratch):
    import os

    from dimlake.schemas import TRIP

    def write(path, lines, header):
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            fh.write("\n".join([header, *lines]) + "\n")

    # Made-up trips and one station in the monthly file format.
    start = "2018-01-02 08:00:00.000000"
    trips = [f"{i},{start},{start},{i % 2},{60 + i}.00,1,A St,1,A St,Subscriber,Male,{1930 + i}" for i in range(6)]
    write(f"{scratch}/trips/2018/1/trips.csv", trips, ",".join(TRIP.fieldNames()))
    write(
        f"{scratch}/stations/stations.csv",
        ["1,A St,Town,41.000000,-87.000000,15,2013-06-10 10:43:46.000000"],
        "id,name,city,latitude,longitude,dpcapacity,online_date",
    )
    wh = f"{scratch}/wh"
    args = ["load-trips", "--trips", f"{scratch}/trips/*/*/*.csv", "--stations", f"{scratch}/stations/stations.csv"]
    assert main([*args, "--warehouse", wh]) == 0
    assert main(["trip-reports", "--warehouse", wh]) == 0
    facts = spark.read.parquet(f"{wh}/trips_facts")
    assert facts.count() == 2
    assert spark.read.parquet(f"{wh}/older_riders").count() == 6
