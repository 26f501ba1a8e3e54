from twotrack.cli import main

main()
