from firstbell.cli import main

main()
