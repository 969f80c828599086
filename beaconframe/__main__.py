from beaconframe.cli import main

main()
