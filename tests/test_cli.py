from feedcast.__main__ import main


def test_run_shows_rows(spark, sf0001, capsys):
    assert main(["run", "list_bike_stations", "--tables", sf0001, "--show", "2"]) == 0
    assert "station_id" in capsys.readouterr().out
