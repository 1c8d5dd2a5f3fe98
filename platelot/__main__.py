from platelot.cli import main

main()
