from chartmill.cli import main

main()
